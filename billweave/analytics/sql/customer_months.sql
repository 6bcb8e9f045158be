-- uses: int_paid_invoices
SELECT
    customer_id, invoice_month, sum(amount_eur) AS eur,
    min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month
FROM int_paid_invoices
WHERE customer_id IS NOT NULL
GROUP BY customer_id, invoice_month
HAVING eur > 0
