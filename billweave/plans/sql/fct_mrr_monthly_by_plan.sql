-- uses: month_plan_grid, int_paid_invoices
SELECT
    g.month_start AS revenue_month,
    g.plan_name,
    coalesce(sum(p.amount_eur), 0)::DECIMAL(18, 2) AS mrr_eur,
    count(p.amount_eur) AS paid_invoices,
    count(DISTINCT p.subscription_id) AS paying_subscriptions
FROM month_plan_grid g
LEFT JOIN int_paid_invoices p ON (p.invoice_month, p.plan_name) = (g.month_start, g.plan_name)
GROUP BY ALL
