-- uses: stg_customers, stg_subscriptions, stg_invoices, rej_subscriptions, rej_invoices, int_paid_invoices
SELECT
    *,
    raw_c + raw_s + raw_i AS raw_total,
    raw_c + raw_s - (stg_c + stg_s + rej_s) AS collapsed,
    rej_s + rej_i AS quarantined,
    stg_c + stg_s + stg_i AS usable
FROM (SELECT count() AS raw_c FROM raw_customers)
POSITIONAL JOIN (SELECT count() AS raw_s FROM raw_subscriptions)
POSITIONAL JOIN (SELECT count() AS raw_i FROM raw_invoices)
POSITIONAL JOIN (SELECT count() AS stg_c FROM stg_customers)
POSITIONAL JOIN (SELECT count() AS stg_s FROM stg_subscriptions)
POSITIONAL JOIN (SELECT count() AS stg_i FROM stg_invoices)
POSITIONAL JOIN (SELECT count() AS rej_s FROM rej_subscriptions)
POSITIONAL JOIN (SELECT count() AS rej_i FROM rej_invoices)
POSITIONAL JOIN (SELECT count() AS paid FROM int_paid_invoices)
POSITIONAL JOIN (SELECT count() AS scheduled FROM stg_subscriptions WHERE subscription_state = 'pending_cancellation')
