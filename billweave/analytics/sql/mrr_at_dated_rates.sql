-- uses: typed_invoices, stg_subscriptions
WITH rates AS (
    SELECT DISTINCT ON (currency, rate_date) * FROM fx_rates
    WHERE eur_rate > 0
    ORDER BY published_at DESC, eur_rate DESC
), converted AS (
    SELECT invoice_date, owner.plan_name, round(amount::DECIMAL(20, 2) * if(i.currency = 'EUR', 1, eur_rate), 2) AS eur
    FROM typed_invoices i
    JOIN stg_subscriptions staged_under USING (subscription_id)
    JOIN stg_subscriptions owner USING (subscription_id)
    ASOF LEFT JOIN rates ON rates.currency = i.currency AND invoice_date >= rate_date
    WHERE i.status = 'paid' AND amount > 0 AND invoice_date <= DATE '2026-07-28'
)
SELECT
    date_trunc('month', invoice_date)::DATE AS revenue_month, plan_name, ifnull(sum(eur), 0)::DECIMAL(18, 2) AS mrr_eur,
    count(eur) AS converted_invoices, count(*) - count(eur) AS unconverted_invoices
FROM converted
GROUP BY ALL
