-- uses: fct_mrr_monthly_by_plan, stg_subscriptions
WITH terms AS (
    SELECT
        plan_name, monthly_price, date_trunc('month', start_date) AS opens,
        if(status = 'cancelled' AND end_date <= DATE '2026-07-28', date_trunc('month', end_date), 'infinity') AS closes
    FROM stg_subscriptions
    WHERE start_date <= DATE '2026-07-28'
)
SELECT
    revenue_month, plan_name,
    count(*) FILTER (opens < revenue_month AND closes >= revenue_month) AS opening_subscriptions,
    count(*) FILTER (opens = revenue_month) AS started,
    count(*) FILTER (closes = revenue_month) AS churned,
    count(*) FILTER (opens <= revenue_month AND closes > revenue_month) AS closing_subscriptions,
    sum(if(opens <= revenue_month AND closes > revenue_month, monthly_price, 0))::DECIMAL(18, 2) AS contractual_mrr_eur,
    mrr_eur AS billed_mrr_eur,
    churned / nullif(opening_subscriptions, 0) AS churn_rate
FROM fct_mrr_monthly_by_plan LEFT JOIN terms USING (plan_name)
GROUP BY revenue_month, plan_name, mrr_eur
