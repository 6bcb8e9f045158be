-- uses: usable_subscription_copies
WITH typed AS (
    SELECT
        snapshot_date,
        trim(subscription_id, ' ') AS subscription_id,
        try_cast(regexp_extract(invoice_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$') AS DATE) AS invoice_date,
        try_cast(regexp_extract(amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DECIMAL(12, 2)) AS amount,
        MAP {'EUR': 1, 'SEK': 0.087}[upper(trim(currency, ' '))] AS rate
    FROM invoice_snapshots
    WHERE lower(trim(status, ' ')) = 'paid'
)
SELECT
    snapshot_date, subscription_id, owner.plan_name, invoice_date,
    date_trunc('month', invoice_date)::DATE AS revenue_month, round(amount::DECIMAL(20, 2) * rate, 2) AS amount_eur
FROM typed
JOIN usable_subscription_copies staged_under USING (snapshot_date, subscription_id)
JOIN usable_subscription_copies owner USING (snapshot_date, subscription_id)
WHERE amount > 0 AND rate IS NOT NULL AND invoice_date BETWEEN DATE '0001-01-01' AND snapshot_date
