-- uses: int_month_spine, stg_subscriptions
SELECT month_start, unnest((SELECT list(DISTINCT plan_name) FROM stg_subscriptions)) AS plan_name
FROM int_month_spine
