-- uses: fct_mrr_monthly_by_plan
SELECT
    revenue_month,
    sum(if(plan_name = 'scale', mrr_eur, 0))::DECIMAL(18, 2) AS scale_eur,
    sum(if(plan_name = 'growth', mrr_eur, 0))::DECIMAL(18, 2) AS growth_eur,
    sum(if(plan_name = 'starter', mrr_eur, 0))::DECIMAL(18, 2) AS starter_eur,
    sum(mrr_eur)::DECIMAL(18, 2) AS total_eur,
    sum(paying_subscriptions)::BIGINT AS paying_subscriptions
FROM fct_mrr_monthly_by_plan
GROUP BY revenue_month
