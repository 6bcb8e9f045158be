-- uses: base_subscriptions, rej_invoices
SELECT DISTINCT customer_id
FROM base_subscriptions
WHERE customer_id IS NOT NULL
    AND (reject_reason IS NOT NULL OR subscription_id IN (SELECT subscription_id FROM rej_invoices))
