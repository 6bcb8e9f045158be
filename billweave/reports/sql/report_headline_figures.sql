-- uses: mrr_pivot, int_paid_invoices, dim_customer_ltv, top_customers, fct_churn_monthly
-- uses: rej_subscriptions, rej_invoices
SELECT * REPLACE (top10_share / nullif(revenue_eur, 0) AS top10_share)
FROM (
    SELECT
        ifnull(sum(total_eur), 0)::DECIMAL(18, 2) AS revenue_eur,
        min(revenue_month) AS first_month,
        max(revenue_month) AS last_month,
        last(total_eur ORDER BY revenue_month) AS last_mrr_eur,
        last(paying_subscriptions ORDER BY revenue_month) AS last_paying_subscriptions,
        first(revenue_month ORDER BY total_eur DESC, revenue_month) AS peak_month,
        max(total_eur) AS peak_mrr_eur,
        sum(scale_eur) / nullif(sum(total_eur), 0) AS scale_share
    FROM mrr_pivot
)
POSITIONAL JOIN (SELECT count() AS paid_invoices FROM int_paid_invoices)
POSITIONAL JOIN (
    SELECT count() AS customers, count() FILTER (current_status = 'active') AS active_customers FROM dim_customer_ltv
)
POSITIONAL JOIN (SELECT ifnull(sum(lifetime_paid_eur), 0) AS top10_share FROM top_customers WHERE position <= 10)
POSITIONAL JOIN (
    SELECT
        ifnull(sum(m.churned_subscriptions), 0)::BIGINT AS churned_subscriptions,
        ifnull(sum(m.churned_mrr_eur), 0)::DECIMAL(18, 2) AS churned_mrr_eur,
        ifnull(sum(m.churned_subscriptions) FILTER (churn_month >= DATE '2025-08-01'), 0)::BIGINT
            AS churned_last_12_months
    FROM fct_churn_monthly m
)
POSITIONAL JOIN (SELECT count() AS quarantined_subscriptions FROM rej_subscriptions)
POSITIONAL JOIN (SELECT count() AS quarantined_invoices FROM rej_invoices)
