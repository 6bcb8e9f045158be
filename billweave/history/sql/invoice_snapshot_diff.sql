-- uses: invoice_copy_dates
WITH contents AS (
    SELECT
        snapshot_date AS copied_on, trim(invoice_id, ' ') AS invoice_id,
        list_sort(list(DISTINCT to_json([subscription_id, invoice_date, amount, currency, status])::VARCHAR)) AS content
    FROM invoice_snapshots
    WHERE trim(invoice_id, ' ') <> ''
    GROUP BY ALL
)
SELECT
    snapshot_date, previous_date, invoice_id,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind
FROM (FROM contents JOIN invoice_copy_dates ON copied_on = previous_date) earlier
FULL JOIN (FROM contents JOIN invoice_copy_dates ON copied_on = snapshot_date) later
    USING (snapshot_date, previous_date, invoice_id)
WHERE earlier.content IS DISTINCT FROM later.content
