-- uses: customer_months, int_month_spine
SELECT
    month_start AS revenue_month,
    count(*) AS base_customers,
    sum(base.eur)::DECIMAL(18, 2) AS base_eur,
    sum(ifnull(now.eur, 0))::DECIMAL(18, 2) AS current_eur,
    sum(least(base.eur, ifnull(now.eur, 0)))::DECIMAL(18, 2) AS kept_eur,
    current_eur / base_eur AS net_retention,
    kept_eur / base_eur AS gross_retention
FROM int_month_spine
JOIN customer_months base ON base.invoice_month + INTERVAL 12 MONTH = month_start
LEFT JOIN customer_months now ON now.invoice_month = month_start AND now.customer_id = base.customer_id
GROUP BY month_start
