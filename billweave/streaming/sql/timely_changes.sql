SELECT DISTINCT ON (change_id)
    change_id, op, changed_at, nullif(trim(invoice_id, ' '), '') AS invoice_id,
    nullif(trim(subscription_id, ' '), '') AS subscription_id,
    ifnull(nullif(upper(trim(currency, ' ')), ''), '??') AS currency, lower(trim(status, ' ')) AS status
FROM invoice_changes
WHERE received_at <= changed_at + INTERVAL 168 HOUR
