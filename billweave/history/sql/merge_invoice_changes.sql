-- uses: deciding_changes
SELECT r.*, NULL::BIGINT AS last_change_id
FROM raw_invoices r ANTI JOIN deciding_changes c ON trim(c.invoice_id, ' ') = trim(r.invoice_id, ' ')
UNION ALL
SELECT invoice_id, subscription_id, invoice_date, amount, currency, status, change_id
FROM deciding_changes
WHERE op <> 'delete'
