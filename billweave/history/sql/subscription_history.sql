-- uses: usable_subscription_copies
WITH copies AS (
    SELECT snapshot_date, row_number() OVER days AS copy_no, lead(snapshot_date) OVER days AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM subscription_snapshots)
    WINDOW days AS (ORDER BY snapshot_date)
), present AS (
    SELECT *, if(ends >= starts, ends, NULL) AS end_date
    FROM usable_subscription_copies JOIN copies USING (snapshot_date)
    QUALIFY count(subscription_id) OVER (PARTITION BY snapshot_date, subscription_id) = 1
), runs AS (
    SELECT *, copy_no - row_number() OVER (
        PARTITION BY subscription_id, plan_name, monthly_price, status, end_date ORDER BY copy_no
    ) AS run
    FROM present
)
SELECT
    subscription_id, row_number() OVER (PARTITION BY subscription_id ORDER BY min(copy_no))::INT AS version_no,
    plan_name, monthly_price, status, end_date,
    min(snapshot_date) AS valid_from, last(next_date ORDER BY copy_no) AS valid_to
FROM runs
GROUP BY subscription_id, plan_name, monthly_price, status, end_date, run
