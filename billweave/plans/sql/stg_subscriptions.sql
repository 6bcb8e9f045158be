-- uses: base_subscriptions
SELECT
    * EXCLUDE (end_date_raw, status, reject_reason),
    if(end_date_raw < start_date, NULL, end_date_raw) AS end_date,
    end_date_raw,
    status,
    CASE
        WHEN status <> 'cancelled' THEN if(start_date <= DATE '2026-07-28', status, 'pending')
        WHEN DATE '2026-07-28' BETWEEN start_date AND end_date_raw - 1 THEN 'pending_cancellation'
        ELSE 'cancelled'
    END AS subscription_state
FROM base_subscriptions
WHERE reject_reason IS NULL
