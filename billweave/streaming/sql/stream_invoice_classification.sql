-- uses: base_invoices
SELECT
    ifnull(reject_reason, 'usable') AS disposition, date_trunc('month', invoice_date)::DATE AS invoice_month,
    count(*) AS invoices, ifnull(sum(amount_eur), 0)::DECIMAL(18, 2) AS amount_eur
FROM base_invoices
GROUP BY ALL
