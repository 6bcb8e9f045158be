FROM (
    SELECT
        snapshot_date,
        trim(subscription_id, ' ') AS subscription_id,
        lower(trim(plan_name, ' ')) AS plan_name,
        try_cast(regexp_extract(monthly_price, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DECIMAL(10, 2)) AS monthly_price,
        lower(trim(status, ' ')) AS status,
        try_cast(regexp_extract(start_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$') AS DATE) AS starts,
        try_cast(regexp_extract(end_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$') AS DATE) AS ends
    FROM (SELECT DISTINCT * FROM subscription_snapshots)
)
WHERE plan_name IN ('starter', 'growth', 'scale') AND status IN ('active', 'paused', 'cancelled')
    AND monthly_price > 0 AND starts >= DATE '0001-01-01'
