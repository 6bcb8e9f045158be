-- uses: raw_cells
SELECT source_table, column_name, raw_value, count(*) AS occurrences
FROM raw_cells
JOIN (
    VALUES
        ('raw_subscriptions', 'plan_name', ['starter', 'growth', 'scale']),
        ('raw_subscriptions', 'status', ['active', 'paused', 'cancelled']),
        ('raw_invoices', 'currency', ['EUR']),
        ('raw_invoices', 'status', ['paid', 'failed', 'open'])
) domains (source_table, column_name, accepted) USING (source_table, column_name)
WHERE NOT list_contains(accepted, raw_value)
GROUP BY ALL
