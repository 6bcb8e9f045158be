-- uses: customer_months, int_month_spine
WITH compared AS (
    SELECT invoice_month, now.cohort_month, now.eur, before.eur AS last_eur
    FROM customer_months now
    FULL JOIN (SELECT * REPLACE ((invoice_month + INTERVAL 1 MONTH)::DATE AS invoice_month) FROM customer_months) before
        USING (customer_id, invoice_month)
)
SELECT revenue_month, ifnull(COLUMNS('.*_eur'), 0)::DECIMAL(18, 2) AS "\0"
FROM (
    SELECT
        month_start AS revenue_month,
        sum(last_eur) AS opening_eur,
        sum(eur) FILTER (invoice_month = cohort_month) AS new_eur,
        sum(eur) FILTER (invoice_month > cohort_month AND last_eur IS NULL) AS reactivated_eur,
        sum(eur - last_eur) FILTER (eur > last_eur) AS expansion_eur,
        sum(last_eur - eur) FILTER (eur < last_eur) AS contraction_eur,
        sum(last_eur) FILTER (eur IS NULL) AS lost_eur,
        sum(eur) AS closing_eur
    FROM int_month_spine LEFT JOIN compared ON invoice_month = month_start
    GROUP BY month_start
)
