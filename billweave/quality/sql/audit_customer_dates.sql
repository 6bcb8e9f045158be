SELECT 'created_after_cutoff' AS problem, customer_id, created_at, NULL::VARCHAR AS first_subscription_start
FROM raw_customers
WHERE try_cast(created_at AS DATE) > DATE '2026-07-28'
UNION ALL
SELECT DISTINCT
    'created_after_first_subscription', customer_id, created_at,
    (SELECT min(start_date) FROM raw_subscriptions s WHERE s.customer_id = c.customer_id)
FROM raw_customers c
WHERE EXISTS (
    FROM raw_subscriptions s
    WHERE s.customer_id = c.customer_id AND try_cast(s.start_date AS DATE) < try_cast(c.created_at AS DATE)
)
