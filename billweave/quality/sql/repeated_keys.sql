-- uses: stg_customers, stg_subscriptions, stg_invoices
SELECT relation_name, key_value, count(*) AS occurrences, count(DISTINCT content) AS variants
FROM (
    SELECT 'raw_customers', customer_id, to_json(r) FROM raw_customers r
    UNION ALL SELECT 'raw_subscriptions', subscription_id, to_json(r) FROM raw_subscriptions r
    UNION ALL SELECT 'raw_invoices', invoice_id, to_json(r) FROM raw_invoices r
    UNION ALL SELECT 'stg_customers', customer_id, to_json(r) FROM stg_customers r
    UNION ALL SELECT 'stg_subscriptions', subscription_id, to_json(r) FROM stg_subscriptions r
    UNION ALL SELECT 'stg_invoices', invoice_id, to_json(r) FROM stg_invoices r
) records (relation_name, key_value, content)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
