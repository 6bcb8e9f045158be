SELECT 'raw_subscriptions' AS source_table, subscription_id AS record_id, customer_id AS missing_key
FROM raw_subscriptions ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'raw_invoices', invoice_id, subscription_id
FROM raw_invoices ANTI JOIN raw_subscriptions USING (subscription_id)
WHERE subscription_id IS NOT NULL
