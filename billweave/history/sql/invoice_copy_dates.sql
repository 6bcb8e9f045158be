SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM invoice_snapshots)
QUALIFY previous_date IS NOT NULL
