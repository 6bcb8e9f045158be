-- uses: stg_invoices
SELECT
    subscription_id, invoice_month, count(*) AS invoices, count(DISTINCT invoice_id) AS distinct_invoices,
    sum(amount_eur)::DECIMAL(18, 2) AS amount_eur
FROM stg_invoices
GROUP BY ALL
HAVING invoices > 1
