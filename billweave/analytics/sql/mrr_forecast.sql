-- uses: paid_invoices_by_country
WITH recent AS (
    SELECT *, date_diff('month', DATE '2025-06-01', invoice_month) AS t
    FROM paid_invoices_by_country
    WHERE t BETWEEN 1 AND 12
), points AS (
    SELECT country, plan_name, t, ifnull(sum(amount_eur), 0) AS eur
    FROM (SELECT DISTINCT country, plan_name, unnest(range(1, 13)) AS t FROM recent)
    LEFT JOIN recent USING (country, plan_name, t)
    GROUP BY ALL
)
SELECT
    country, plan_name, (DATE '2025-06-01' + to_months(ahead))::DATE AS forecast_month, history_eur,
    greatest(intercept + slope * ahead, 0) AS forecast_eur
FROM (
    SELECT
        country, plan_name, sum(eur)::DECIMAL(18, 2) AS history_eur, regr_intercept(eur, t) AS intercept,
        regr_slope(eur, t) AS slope, unnest(range(13, 19)) AS ahead
    FROM points
    GROUP BY country, plan_name
)
