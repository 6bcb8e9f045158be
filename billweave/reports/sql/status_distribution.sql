-- uses: dim_customer_ltv
SELECT current_status, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share
FROM dim_customer_ltv
GROUP BY current_status
