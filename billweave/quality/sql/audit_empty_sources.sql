WITH copied AS (
    SELECT snapshot_date, 'customer_snapshots' AS origin FROM customer_snapshots
    UNION ALL SELECT snapshot_date, 'subscription_snapshots' FROM subscription_snapshots
    UNION ALL SELECT snapshot_date, 'invoice_snapshots' FROM invoice_snapshots
)
SELECT snapshot_date, source_table, count(*) FILTER (origin = source_table) AS row_count, row_count = 0 AS is_empty
FROM (
    SELECT *, unnest(['customer_snapshots', 'subscription_snapshots', 'invoice_snapshots']) AS source_table FROM copied
)
GROUP BY snapshot_date, source_table
