-- uses: timely_changes
SELECT
    window_start, currency, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
    failures / attempts AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM timely_changes
)
WHERE op = 'update' AND status IN ('paid', 'failed')
GROUP BY window_start, currency
