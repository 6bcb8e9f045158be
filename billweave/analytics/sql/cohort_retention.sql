-- uses: customer_months
WITH cohorts AS (
    SELECT
        cohort_month, count(DISTINCT customer_id) AS cohort_customers,
        unnest(generate_series(cohort_month, DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS invoice_month
    FROM customer_months
    GROUP BY cohort_month
)
SELECT
    cohort_month, date_diff('month', cohort_month, invoice_month)::INT AS months_since, cohort_customers,
    count(eur) AS paying_customers, ifnull(sum(eur), 0)::DECIMAL(18, 2) AS revenue_eur,
    count(eur) / cohort_customers AS retention,
    sum(sum(eur)) OVER (PARTITION BY cohort_month ORDER BY invoice_month)::DECIMAL(18, 2) AS cumulative_eur
FROM cohorts LEFT JOIN customer_months USING (cohort_month, invoice_month)
GROUP BY cohort_month, invoice_month, cohort_customers
