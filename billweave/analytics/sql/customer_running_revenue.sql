-- uses: int_paid_invoices
SELECT
    customer_id, invoice_id, invoice_date, amount_eur,
    (sum(amount_eur) OVER to_date)::DECIMAL(18, 2) AS paid_to_date_eur, count(*) OVER to_date AS invoices_to_date
FROM int_paid_invoices
WHERE customer_id IS NOT NULL
WINDOW to_date AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id NULLS FIRST)
