-- uses: cleaning_funnel, masked_active_customers, fct_mrr_monthly_by_plan, fct_churn_monthly, top_customers
-- uses: status_distribution, revenue_by_country, quarantine_ledger
SELECT 'counts' AS section, 1::BIGINT AS position, to_json(counts)::VARCHAR AS entry
FROM (
    SELECT * EXCLUDE (raw_total, collapsed, quarantined, usable), (SELECT count() FROM masked_active_customers) AS multi
    FROM cleaning_funnel
) counts
UNION ALL
SELECT
    'mrr', row_number() OVER (ORDER BY revenue_month, plan_name),
    printf('{"m":"%s","p":"%s","eur":%s,"inv":%s,"subs":%s}', UNPACK(COLUMNS(*)::VARCHAR))
FROM fct_mrr_monthly_by_plan
UNION ALL
SELECT
    'churn', row_number() OVER (ORDER BY churn_month), printf('{"m":"%s","n":%s,"eur":%s}', UNPACK(COLUMNS(*)::VARCHAR))
FROM fct_churn_monthly
UNION ALL
SELECT
    'ltv', position,
    (to_json({
        id: customer_id, name: customer_name, country: country, status: current_status, plans: plans_ever,
        current: current_plans
    })::VARCHAR)[:-2] || ',"eur":' || lifetime_paid_eur || ','
        || (to_json({inv: paid_invoices, excl: has_excluded_records, first: first_subscription_date})::VARCHAR)[2:]
FROM top_customers
UNION ALL
SELECT
    'status', 1, concat('{', string_agg('"' || current_status || '":' || customers, ',' ORDER BY current_status), '}')
FROM status_distribution
UNION ALL
SELECT 'country', position, concat('{"c":', to_json(country), ',"n":', customers, ',"eur":', revenue_eur, '}')
FROM revenue_by_country
UNION ALL
SELECT 'rej', position, to_json({id: record_id, reason: reject_reason})::VARCHAR
FROM quarantine_ledger
