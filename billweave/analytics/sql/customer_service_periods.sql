-- uses: subscription_terms
WITH days AS (
    SELECT
        customer_id, day, count(*) AS running, count(*) FILTER (day = start_date) AS started,
        day - row_number() OVER (PARTITION BY customer_id ORDER BY day)::INT AS period
    FROM (
        SELECT *, unnest(generate_series(start_date, covered_through, INTERVAL 1 DAY))::DATE AS day
        FROM subscription_terms
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, day
)
SELECT
    customer_id, min(day) AS period_start, max(day) AS period_end, sum(started)::BIGINT AS subscriptions,
    max(running) AS peak_concurrent,
    (min(day) - lag(max(day)) OVER (PARTITION BY customer_id ORDER BY period) - 1)::INT AS gap_days
FROM days
GROUP BY customer_id, period
