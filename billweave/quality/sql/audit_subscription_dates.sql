FROM (
    SELECT
        unnest([
            if(starts > DATE '2026-07-28' OR ends > DATE '2026-07-28', 'dates_after_cutoff', NULL),
            if(ends < starts, 'end_before_start', NULL)
        ]) AS problem,
        subscription_id, start_date, end_date, status
    FROM (SELECT *, try_cast(start_date AS DATE) AS starts, try_cast(end_date AS DATE) AS ends FROM raw_subscriptions)
)
WHERE problem IS NOT NULL
