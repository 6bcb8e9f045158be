-- uses: dim_customer_ltv
SELECT
    country, row_number() OVER (ORDER BY revenue_eur DESC, country) AS position, customers, revenue_eur,
    if(country = '??', NULL, revenue_eur / customers) AS eur_per_customer
FROM (
    SELECT ifnull(country, '??'), count(*), sum(lifetime_paid_eur)::DECIMAL(18, 2) FROM dim_customer_ltv GROUP BY ALL
) countries (country, customers, revenue_eur)
