-- uses: stg_subscriptions
SELECT
    customer_id,
    count(*) FILTER (subscription_state = 'active') OVER (PARTITION BY customer_id) AS active_subscriptions,
    subscription_id AS latest_subscription_id,
    subscription_state AS latest_state
FROM stg_subscriptions
QUALIFY active_subscriptions > 0 AND latest_state <> 'active' AND 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC NULLS LAST, subscription_state DESC
)
