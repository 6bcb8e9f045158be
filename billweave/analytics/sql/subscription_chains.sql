-- uses: stg_subscriptions
WITH RECURSIVE known AS (
    FROM stg_subscriptions QUALIFY count(subscription_id) OVER (PARTITION BY subscription_id) = 1
), linked AS (
    SELECT subscription_id, plan_name, start_date, (
        SELECT min(p.subscription_id) FROM known p
        WHERE p.customer_id = s.customer_id AND p.status = 'cancelled' AND p.end_date + 1 = s.start_date
    ) AS predecessor_id
    FROM known s
), chains AS (
    SELECT
        subscription_id, plan_name, predecessor_id, subscription_id AS root_id, 0 AS chain_depth,
        start_date AS root_start_date, plan_name AS root_plan
    FROM linked
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT s.subscription_id, s.plan_name, s.predecessor_id, root_id, chain_depth + 1, root_start_date, root_plan
    FROM linked s JOIN chains c ON c.subscription_id = s.predecessor_id
)
FROM chains
