-- uses: stg_customers, stg_subscriptions, int_paid_invoices, int_month_spine
WITH standings AS (
    SELECT
        cutoff_date,
        (
            SELECT list(CASE
                WHEN status <> 'cancelled' THEN if(start_date <= cutoff_date, status, 'pending')
                WHEN cutoff_date BETWEEN start_date AND end_date - 1 THEN 'pending_cancellation'
                ELSE 'cancelled'
            END)
            FROM stg_subscriptions s WHERE s.customer_id = c.customer_id
        ) AS states,
        (
            SELECT sum(amount_eur) FROM int_paid_invoices p
            WHERE p.customer_id = c.customer_id AND invoice_date <= cutoff_date
        ) AS eur
    FROM (
        SELECT
            customer_id,
            unnest((SELECT list(least(last_day(month_start), DATE '2026-07-28')) FROM int_month_spine)) AS cutoff_date
        FROM stg_customers
    ) c
)
SELECT
    cutoff_date,
    ifnull(
        [s FOR s IN ['active', 'pending_cancellation', 'paused', 'pending', 'cancelled'] IF s IN states][1],
        'no_eligible_subscription'
    ) AS current_status,
    count(*) AS customers,
    ifnull(sum(eur), 0)::DECIMAL(18, 2) AS lifetime_paid_eur
FROM standings
GROUP BY ALL
