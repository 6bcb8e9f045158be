SELECT
    trim(r.subscription_id, ' ') AS subscription_id,
    trim(r.customer_id, ' ') AS customer_id,
    v.plan AS plan_name,
    v.price AS monthly_price,
    v.starts AS start_date,
    try_cast(r.end_date AS DATE) AS end_date_raw,
    v.standing AS status,
    coalesce(
        if(v.plan IN ('starter', 'growth', 'scale'), NULL, 'unknown_plan'),
        if(v.price > 0, NULL, 'non_positive_price'),
        if(v.starts IS NOT NULL, NULL, 'missing_start_date'),
        if(v.standing IN ('active', 'paused', 'cancelled'), NULL, 'unknown_status')
    ) AS reject_reason
FROM (SELECT DISTINCT * FROM raw_subscriptions) r,
LATERAL (
    SELECT
        lower(trim(r.plan_name, ' ')) AS plan,
        try_cast(r.monthly_price AS DECIMAL(10, 2)) AS price,
        try_cast(r.start_date AS DATE) AS starts,
        lower(trim(r.status, ' ')) AS standing
) v
