-- uses: stg_invoices, stg_subscriptions
SELECT invoice_id, subscription_id, invoice_date, end_date
FROM stg_invoices JOIN stg_subscriptions USING (subscription_id)
WHERE end_date < invoice_date
