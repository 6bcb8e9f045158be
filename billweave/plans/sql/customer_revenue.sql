-- uses: int_paid_invoices
SELECT customer_id, sum(amount_eur)::DECIMAL(18, 2) AS lifetime_paid_eur, count(*) AS paid_invoices
FROM int_paid_invoices
GROUP BY customer_id
