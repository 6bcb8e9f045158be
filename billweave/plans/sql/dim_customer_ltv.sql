-- uses: stg_customers, customer_plan_mix, customer_revenue, customers_with_exclusions
SELECT
    * EXCLUDE (email_raw, created_at_raw) REPLACE (
        ifnull(subscriptions_count, 0) AS subscriptions_count,
        ifnull(active_subscriptions, 0) AS active_subscriptions,
        ifnull(current_status, 'no_eligible_subscription') AS current_status,
        ifnull(lifetime_paid_eur, 0)::DECIMAL(18, 2) AS lifetime_paid_eur,
        ifnull(paid_invoices, 0) AS paid_invoices
    ),
    (customer_id IN (FROM customers_with_exclusions)) IS TRUE AS has_excluded_records
FROM stg_customers
LEFT JOIN customer_plan_mix USING (customer_id)
LEFT JOIN customer_revenue USING (customer_id)
