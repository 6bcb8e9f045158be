-- uses: deciding_changes
SELECT
    trim(invoice_id, ' ') AS invoice_id,
    if(op = 'delete', NULL, COLUMNS(['subscription_id', 'invoice_date', 'amount', 'currency', 'status'])) AS "\0",
    change_id AS last_change_id,
    op = 'delete' AS deleted
FROM deciding_changes
