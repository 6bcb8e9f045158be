-- uses: paid_invoices_by_country
SELECT
    ifnull(p.quarter, 'all') AS revenue_quarter, ifnull(p.country, 'all') AS country,
    ifnull(p.plan_name, 'all') AS plan_name, sum(amount_eur)::DECIMAL(18, 2) AS revenue_eur,
    count(*) AS paid_invoices, count(DISTINCT customer_id) AS paying_customers
FROM (SELECT *, strftime(invoice_date, '%Y-Q') || quarter(invoice_date) AS quarter FROM paid_invoices_by_country) p
GROUP BY CUBE (p.quarter, p.country, p.plan_name)
HAVING paid_invoices > 0
