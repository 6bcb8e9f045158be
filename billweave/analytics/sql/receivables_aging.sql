-- uses: stg_invoices, stg_subscriptions
SELECT
    customer_id, count(*) AS unpaid_invoices, min(invoice_date) AS oldest_invoice_date,
    sum(amount_eur)::DECIMAL(18, 2) AS unpaid_eur,
    sum(if(age <= 30, amount_eur, 0))::DECIMAL(18, 2) AS eur_0_30,
    sum(if(age BETWEEN 31 AND 60, amount_eur, 0))::DECIMAL(18, 2) AS eur_31_60,
    sum(if(age BETWEEN 61 AND 90, amount_eur, 0))::DECIMAL(18, 2) AS eur_61_90,
    sum(if(age > 90, amount_eur, 0))::DECIMAL(18, 2) AS eur_over_90
FROM (
    SELECT
        *, DATE '2026-07-28' - invoice_date AS age,
        (SELECT min(customer_id) FROM stg_subscriptions s WHERE s.subscription_id = i.subscription_id) AS customer_id
    FROM stg_invoices i
)
WHERE status IN ('open', 'failed') AND age >= 0
GROUP BY customer_id
