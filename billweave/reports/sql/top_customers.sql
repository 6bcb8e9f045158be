-- uses: dim_customer_ltv, fct_mrr_monthly_by_plan
SELECT
    row_number() OVER (ORDER BY lifetime_paid_eur DESC, customer_id, customer_name, country) AS position,
    customer_id, customer_name, country, current_status, plans_ever, current_plans, lifetime_paid_eur, paid_invoices,
    has_excluded_records, first_subscription_date,
    lifetime_paid_eur / (SELECT nullif(sum(mrr_eur), 0) FROM fct_mrr_monthly_by_plan) AS revenue_share
FROM dim_customer_ltv
QUALIFY position <= 25
