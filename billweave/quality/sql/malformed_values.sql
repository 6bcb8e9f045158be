WITH cells (snapshot_date, source_table, record_id, column_name, raw_value, size_limit) AS (
    SELECT snapshot_date, 'customer_snapshots', customer_id, 'created_at', created_at, NULL FROM customer_snapshots
    UNION ALL
    SELECT
        snapshot_date, 'subscription_snapshots', subscription_id, unnest(['monthly_price', 'start_date', 'end_date']),
        unnest([monthly_price, start_date, end_date]), unnest([100000000, NULL, NULL])
    FROM subscription_snapshots
    UNION ALL
    SELECT
        snapshot_date, 'invoice_snapshots', invoice_id, unnest(['invoice_date', 'amount']),
        unnest([invoice_date, amount]), unnest([NULL, 10000000000])
    FROM invoice_snapshots
)
SELECT * EXCLUDE (size_limit)
FROM cells
WHERE trim(raw_value, ' ') <> '' AND if(
    size_limit IS NULL,
    raw_value SIMILAR TO ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *' AND try_cast(raw_value AS DATE) >= DATE '0001-01-01',
    raw_value SIMILAR TO ' *[+-]?[0-9]+(\.[0-9]+)? *' AND abs(try_cast(raw_value AS DECIMAL(38, 2))) < size_limit
) IS NOT TRUE
