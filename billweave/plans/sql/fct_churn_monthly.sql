-- uses: int_month_spine, churned_subscriptions
SELECT
    month_start AS churn_month,
    count(c.end_date) AS churned_subscriptions,
    coalesce(sum(c.monthly_price), 0)::DECIMAL(18, 2) AS churned_mrr_eur
FROM int_month_spine
LEFT JOIN churned_subscriptions c ON c.churn_month = month_start
GROUP BY month_start
