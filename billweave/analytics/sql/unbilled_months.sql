-- uses: stg_subscriptions, stg_invoices, rej_invoices
WITH due AS (
    SELECT subscription_id, date_trunc('month', due_date)::DATE AS invoice_month, max(monthly_price) AS price
    FROM (
        SELECT *, start_date + to_months(unnest(range(date_diff('month', start_date, DATE '2026-08-01')))) AS due_date
        FROM stg_subscriptions
    )
    WHERE subscription_id IS NOT NULL AND due_date <= least(end_date, DATE '2026-07-28')
    GROUP BY ALL
)
SELECT
    subscription_id, invoice_month AS due_month, price::DECIMAL(18, 2) AS expected_eur,
    EXISTS (
        FROM rej_invoices r
        WHERE r.subscription_id = due.subscription_id AND date_trunc('month', r.invoice_date) = invoice_month
    ) AS quarantined
FROM due ANTI JOIN stg_invoices USING (subscription_id, invoice_month)
