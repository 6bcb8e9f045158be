-- uses: rej_subscriptions, rej_invoices, int_paid_invoices, int_month_spine
-- uses: fct_mrr_monthly_by_plan, dim_customer_ltv, fct_churn_monthly
SELECT
    relation_name, result.column_name, result.rule_name, rows_checked,
    coalesce(result.failures, 0) AS failures, if(result.failures > 0, 'error', 'pass') AS status
FROM (
    SELECT 'rej_subscriptions', count(*), unnest([
        ('subscription_id', 'not_null', count(*) - count(subscription_id)),
        ('reject_reason', 'not_null', count(*) - count(reject_reason)),
        ('reject_reason', 'accepted_values', count(DISTINCT reject_reason) FILTER (reject_reason NOT IN (
            'unknown_plan', 'non_positive_price', 'missing_start_date', 'unknown_status'
        )))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM rej_subscriptions
    UNION ALL
    SELECT 'rej_invoices', count(*), unnest([
        ('invoice_id', 'not_null', count(*) - count(invoice_id)),
        ('reject_reason', 'not_null', count(*) - count(reject_reason)),
        ('reject_reason', 'accepted_values', count(DISTINCT reject_reason) FILTER (reject_reason NOT IN (
            'missing_invoice_date', 'missing_amount', 'non_positive_amount', 'unsupported_currency',
            'unknown_status', 'unknown_subscription', 'rejected_subscription'
        )))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM rej_invoices
    UNION ALL
    SELECT 'int_paid_invoices', count(*), unnest([
        ('invoice_id', 'not_null', count(*) - count(invoice_id)),
        ('invoice_id', 'unique', len([n FOR n IN map_values(histogram(invoice_id)) IF n > 1]))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM int_paid_invoices
    UNION ALL
    SELECT 'int_month_spine', count(*), unnest([
        ('month_start', 'not_null', count(*) - count(month_start)),
        ('month_start', 'unique', len([n FOR n IN map_values(histogram(month_start)) IF n > 1]))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM int_month_spine
    UNION ALL
    SELECT 'fct_mrr_monthly_by_plan', count(*), unnest([
        ('revenue_month', 'not_null', count(*) - count(revenue_month)),
        ('plan_name', 'not_null', count(*) - count(plan_name)),
        ('mrr_eur', 'not_null', count(*) - count(mrr_eur)),
        ('paid_invoices', 'not_null', count(*) - count(paid_invoices)),
        ('paying_subscriptions', 'not_null', count(*) - count(paying_subscriptions)),
        ('plan_name', 'accepted_values', count(DISTINCT plan_name) FILTER (plan_name NOT IN (
            'starter', 'growth', 'scale'
        ))),
        ('mrr_eur', 'non_negative', count(*) FILTER (mrr_eur < 0))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM fct_mrr_monthly_by_plan
    UNION ALL
    SELECT 'dim_customer_ltv', count(*), unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('subscriptions_count', 'not_null', count(*) - count(subscriptions_count)),
        ('active_subscriptions', 'not_null', count(*) - count(active_subscriptions)),
        ('current_status', 'not_null', count(*) - count(current_status)),
        ('lifetime_paid_eur', 'not_null', count(*) - count(lifetime_paid_eur)),
        ('paid_invoices', 'not_null', count(*) - count(paid_invoices)),
        ('has_excluded_records', 'not_null', count(*) - count(has_excluded_records)),
        ('customer_id', 'unique', len([n FOR n IN map_values(histogram(customer_id)) IF n > 1])),
        ('current_status', 'accepted_values', count(DISTINCT current_status) FILTER (current_status NOT IN (
            'active', 'pending_cancellation', 'paused', 'pending', 'cancelled', 'no_eligible_subscription'
        ))),
        ('lifetime_paid_eur', 'non_negative', count(*) FILTER (lifetime_paid_eur < 0))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM dim_customer_ltv
    UNION ALL
    SELECT 'fct_churn_monthly', count(*), unnest([
        ('churn_month', 'not_null', count(*) - count(churn_month)),
        ('churned_subscriptions', 'not_null', count(*) - count(churned_subscriptions)),
        ('churned_mrr_eur', 'not_null', count(*) - count(churned_mrr_eur)),
        ('churn_month', 'unique', len([n FOR n IN map_values(histogram(churn_month)) IF n > 1])),
        ('churned_subscriptions', 'non_negative', count(*) FILTER (churned_subscriptions < 0)),
        ('churned_mrr_eur', 'non_negative', count(*) FILTER (churned_mrr_eur < 0))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM fct_churn_monthly
) results (relation_name, rows_checked, result)
