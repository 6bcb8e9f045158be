-- uses: stg_invoices, stg_subscriptions
SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start
FROM (SELECT start_date AS day FROM stg_subscriptions UNION ALL SELECT invoice_date FROM stg_invoices)
