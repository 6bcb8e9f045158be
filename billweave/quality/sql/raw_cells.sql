-- Every cell of the three exports as a row of its own.
FROM (SELECT 'raw_customers' AS source_table, customer_id AS record_id, * FROM raw_customers)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_table, record_id))))
UNION ALL
FROM (SELECT 'raw_subscriptions' AS source_table, subscription_id AS record_id, * FROM raw_subscriptions)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_table, record_id))))
UNION ALL
FROM (SELECT 'raw_invoices' AS source_table, invoice_id AS record_id, * FROM raw_invoices)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_table, record_id))))
