-- uses: base_invoices
SELECT
    invoice_id, subscription_id, invoice_date, date_trunc('month', invoice_date)::DATE AS invoice_month,
    amount, currency, amount_eur, status
FROM base_invoices
WHERE reject_reason IS NULL
