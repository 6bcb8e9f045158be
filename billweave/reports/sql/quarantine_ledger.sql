-- uses: rej_subscriptions, rej_invoices
SELECT row_number() OVER (ORDER BY reject_reason, record_id NULLS LAST) AS position, record_id, reject_reason
FROM (
    SELECT subscription_id AS record_id, * FROM rej_subscriptions
    UNION ALL BY NAME
    SELECT invoice_id AS record_id, * FROM rej_invoices
)
