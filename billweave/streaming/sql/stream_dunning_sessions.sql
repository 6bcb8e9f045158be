-- uses: timely_changes
SELECT subscription_id, min(changed_at) AS first_failed_at, max(changed_at) AS last_failed_at, count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY subscription_id ORDER BY changed_at) AS episode
    FROM (
        SELECT
            *,
            changed_at > lag(changed_at) OVER (PARTITION BY subscription_id ORDER BY changed_at) + INTERVAL 72 HOUR
                AS after_gap
        FROM timely_changes
        WHERE op = 'update' AND status = 'failed' AND subscription_id IS NOT NULL
    )
)
GROUP BY subscription_id, episode
