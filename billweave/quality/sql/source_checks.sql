SELECT
    relation_name, result.column_name, result.rule_name, rows_checked,
    coalesce(result.failures, 0) AS failures, if(result.failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'raw_customers', count(*), unnest([
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('country', 'not_null', count(*) - count(country)),
        ('created_at', 'not_null', count(*) - count(created_at)),
        ('customer_id', 'unique', len([n FOR n IN map_values(histogram(customer_id)) IF n > 1])),
        ('email', 'valid_email', count(*) FILTER (NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM raw_customers
    UNION ALL
    SELECT 'raw_subscriptions', count(*), unnest([
        ('subscription_id', 'not_null', count(*) - count(subscription_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('monthly_price', 'not_null', count(*) - count(monthly_price)),
        ('start_date', 'not_null', count(*) - count(start_date)),
        ('subscription_id', 'unique', len([n FOR n IN map_values(histogram(subscription_id)) IF n > 1])),
        ('customer_id', 'relationship', count(customer_id) FILTER (
            (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
        )),
        ('monthly_price', 'positive', count(*) FILTER (try_cast(monthly_price AS DOUBLE) <= 0)),
        ('plan_name', 'accepted_values', count(DISTINCT plan_name) FILTER (plan_name NOT IN (
            'starter', 'growth', 'scale'
        ))),
        ('status', 'accepted_values', count(DISTINCT status) FILTER (status NOT IN ('active', 'paused', 'cancelled')))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_invoices', count(*), unnest([
        ('invoice_id', 'not_null', count(*) - count(invoice_id)),
        ('subscription_id', 'not_null', count(*) - count(subscription_id)),
        ('invoice_date', 'not_null', count(*) - count(invoice_date)),
        ('amount', 'not_null', count(*) - count(amount)),
        ('invoice_id', 'unique', len([n FOR n IN map_values(histogram(invoice_id)) IF n > 1])),
        ('subscription_id', 'relationship', count(subscription_id) FILTER (
            (subscription_id IN (SELECT subscription_id FROM raw_subscriptions)) IS NOT TRUE
        )),
        ('amount', 'positive', count(*) FILTER (try_cast(amount AS DOUBLE) <= 0)),
        ('currency', 'accepted_values', count(DISTINCT currency) FILTER (currency NOT IN ('EUR'))),
        ('status', 'accepted_values', count(DISTINCT status) FILTER (status NOT IN ('paid', 'failed', 'open')))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, failures BIGINT)[])
    FROM raw_invoices
) results (relation_name, rows_checked, result)
