-- uses: stg_customers, stg_subscriptions, stg_invoices, double_billed_months
SELECT
    relation_name, result.column_name, result.rule_name, rows_checked,
    coalesce(result.failures, 0) AS failures, if(result.failures > 0, 'error', 'pass') AS status
FROM (
    SELECT 'stg_customers', count(*), unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('customer_name', 'not_null', count(*) - count(customer_name)),
        ('customer_id', 'unique', len([n FOR n IN map_values(histogram(customer_id)) IF n > 1])),
        ('email', 'valid_email', count(*) FILTER (NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+'))),
        ('country', 'two_capitals', count(*) FILTER (country NOT SIMILAR TO '[A-Z][A-Z]'))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM stg_customers
    UNION ALL
    SELECT 'stg_subscriptions', count(*), unnest([
        ('subscription_id', 'not_null', count(*) - count(subscription_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('plan_name', 'not_null', count(*) - count(plan_name)),
        ('monthly_price', 'not_null', count(*) - count(monthly_price)),
        ('start_date', 'not_null', count(*) - count(start_date)),
        ('status', 'not_null', count(*) - count(status)),
        ('subscription_state', 'not_null', count(*) - count(subscription_state)),
        ('subscription_id', 'unique', len([n FOR n IN map_values(histogram(subscription_id)) IF n > 1])),
        ('monthly_price', 'positive', count(*) FILTER (monthly_price <= 0)),
        ('plan_name', 'accepted_values', count(DISTINCT plan_name) FILTER (plan_name NOT IN (
            'starter', 'growth', 'scale'
        ))),
        ('status', 'accepted_values', count(DISTINCT status) FILTER (status NOT IN ('active', 'paused', 'cancelled'))),
        ('subscription_state', 'accepted_values', count(DISTINCT subscription_state) FILTER (subscription_state NOT IN (
            'active', 'pending_cancellation', 'paused', 'pending', 'cancelled'
        )))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM stg_subscriptions
    UNION ALL
    SELECT 'stg_invoices', count(*), unnest([
        ('invoice_id', 'not_null', count(*) - count(invoice_id)),
        ('subscription_id', 'not_null', count(*) - count(subscription_id)),
        ('invoice_date', 'not_null', count(*) - count(invoice_date)),
        ('invoice_month', 'not_null', count(*) - count(invoice_month)),
        ('amount', 'not_null', count(*) - count(amount)),
        ('currency', 'not_null', count(*) - count(currency)),
        ('amount_eur', 'not_null', count(*) - count(amount_eur)),
        ('status', 'not_null', count(*) - count(status)),
        ('invoice_id', 'unique', len([n FOR n IN map_values(histogram(invoice_id)) IF n > 1])),
        ('subscription_id', 'relationship', count(subscription_id) FILTER (
            (subscription_id IN (SELECT subscription_id FROM stg_subscriptions)) IS NOT TRUE
        )),
        ('amount', 'positive', count(*) FILTER (amount <= 0)),
        ('currency', 'accepted_values', count(DISTINCT currency) FILTER (currency NOT IN ('EUR', 'SEK'))),
        ('status', 'accepted_values', count(DISTINCT status) FILTER (status NOT IN ('paid', 'failed', 'open'))),
        ('subscription_id,invoice_month', 'unique_combination', (SELECT count(*) FROM double_billed_months))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM stg_invoices
) results (relation_name, rows_checked, result)
