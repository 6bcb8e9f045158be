-- uses: dim_customer_ltv
SELECT
    percent_band, count(*) AS customers, sum(eur)::DECIMAL(18, 2) AS revenue_eur, min(eur) AS lowest_eur,
    sum(sum(eur)) OVER (ORDER BY percent_band) / nullif(sum(sum(eur)) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        lifetime_paid_eur AS eur,
        ceil(100 * row_number() OVER (ORDER BY lifetime_paid_eur DESC) / count(*) OVER ())::INT AS percent_band
    FROM dim_customer_ltv
)
GROUP BY percent_band
