-- uses: churned_subscriptions
SELECT churn_month, plan_name, count(*) AS churned_subscriptions, sum(monthly_price)::DECIMAL(18, 2) AS churned_mrr_eur
FROM churned_subscriptions
GROUP BY ALL
