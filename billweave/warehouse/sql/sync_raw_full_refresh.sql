SELECT
    source_table,
    count(cells) AS row_count,
    count(cells) AS distinct_row_ids,
    count(DISTINCT cells) AS distinct_rows,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    ifnull(sum(list_sum([strlen(cell) FOR cell IN cells])), 0)::BIGINT AS text_bytes
FROM (
    SELECT unnest(['raw_customers', 'raw_subscriptions', 'raw_invoices']), NULL::VARCHAR[]
    UNION ALL SELECT 'raw_customers', [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_subscriptions', [*COLUMNS(*)] FROM raw_subscriptions
    UNION ALL SELECT 'raw_invoices', [*COLUMNS(*)] FROM raw_invoices
) records (source_table, cells)
GROUP BY source_table
