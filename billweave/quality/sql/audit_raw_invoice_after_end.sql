SELECT invoice_id, subscription_id, invoice_date, end_date
FROM raw_invoices JOIN raw_subscriptions USING (subscription_id)
WHERE try_cast(end_date AS DATE) < try_cast(invoice_date AS DATE)
