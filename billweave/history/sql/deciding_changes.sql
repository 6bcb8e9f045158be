FROM invoice_changes
WHERE op IN ('insert', 'update', 'delete') AND trim(invoice_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY trim(invoice_id, ' ') ORDER BY change_id DESC) = 1
