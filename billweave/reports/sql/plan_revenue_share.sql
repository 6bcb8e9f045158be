-- uses: fct_mrr_monthly_by_plan
SELECT
    plan_name,
    sum(mrr_eur)::DECIMAL(18, 2) AS revenue_eur,
    sum(paid_invoices)::BIGINT AS paid_invoices,
    sum(mrr_eur) / nullif(sum(sum(mrr_eur)) OVER (), 0) AS revenue_share
FROM fct_mrr_monthly_by_plan
GROUP BY plan_name
