-- uses: subscription_terms
WITH tenures AS (
    SELECT plan_name, has_churned, (covered_through - start_date)::INT AS tenure_days FROM subscription_terms
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_name ORDER BY tenure_days) AS survival
FROM (
    SELECT
        plan_name, tenure_days,
        (SELECT count(*) FROM tenures o WHERE o.plan_name = t.plan_name AND o.tenure_days >= t.tenure_days) AS at_risk,
        count(*) AS churned
    FROM tenures t
    WHERE has_churned
    GROUP BY plan_name, tenure_days
)
