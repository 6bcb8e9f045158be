-- uses: stg_subscriptions
WITH held AS (
    SELECT
        customer_id,
        min(start_date) AS first_subscription_date,
        list(subscription_state) AS states,
        list(plan_name) AS plans,
        list(if(subscription_state IN ('active', 'pending_cancellation'), plan_name, NULL)) AS running_plans
    FROM stg_subscriptions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_id,
    first_subscription_date,
    len(states) AS subscriptions_count,
    len([s FOR s IN states IF s = 'active']) AS active_subscriptions,
    array_to_string(list_sort(list_distinct(plans)), ', ') AS plans_ever,
    nullif(array_to_string(list_sort(list_distinct(running_plans)), ', '), '') AS current_plans,
    [
        s FOR s IN ['active', 'pending_cancellation', 'paused', 'pending', 'cancelled'] IF list_contains(states, s)
    ][1] AS current_status
FROM held
