-- uses: stg_subscriptions
SELECT
    *,
    (status = 'cancelled' AND end_date <= DATE '2026-07-28') IS TRUE AS has_churned,
    if(has_churned, end_date, DATE '2026-07-28') AS covered_through
FROM stg_subscriptions
WHERE start_date <= DATE '2026-07-28'
