-- uses: warehouse_check_totals
SELECT *, failed_checks = 0 AS published
FROM (
    SELECT *, (SELECT failed FROM warehouse_check_totals WHERE suite = 'all') AS failed_checks
    FROM (
        SELECT 'base_subscriptions', 'staging', 'view', count(*) FROM base_subscriptions
        UNION ALL SELECT 'base_invoices', 'staging', 'view', count(*) FROM base_invoices
        UNION ALL SELECT 'stg_customers', 'staging', 'view', count(*) FROM stg_customers
        UNION ALL SELECT 'stg_subscriptions', 'staging', 'view', count(*) FROM stg_subscriptions
        UNION ALL SELECT 'stg_invoices', 'staging', 'view', count(*) FROM stg_invoices
        UNION ALL SELECT 'int_paid_invoices', 'staging', 'view', count(*) FROM int_paid_invoices
        UNION ALL SELECT 'int_month_spine', 'staging', 'view', count(*) FROM int_month_spine
        UNION ALL SELECT 'rej_subscriptions', 'quarantine', 'view', count(*) FROM rej_subscriptions
        UNION ALL SELECT 'rej_invoices', 'quarantine', 'view', count(*) FROM rej_invoices
        UNION ALL SELECT 'fct_mrr_monthly_by_plan', 'marts', 'table', count(*) FROM fct_mrr_monthly_by_plan
        UNION ALL SELECT 'dim_customer_ltv', 'marts', 'table', count(*) FROM dim_customer_ltv
        UNION ALL SELECT 'fct_churn_monthly', 'marts', 'table', count(*) FROM fct_churn_monthly
    ) relations (relation_name, layer, kind, row_count)
)
