-- uses: int_paid_invoices, stg_customers
SELECT *, (SELECT ifnull(min(country), '??') FROM stg_customers c WHERE c.customer_id = p.customer_id) AS country
FROM int_paid_invoices p
