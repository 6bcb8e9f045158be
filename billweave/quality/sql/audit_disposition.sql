-- uses: stg_invoices, rej_invoices, stg_subscriptions, rej_subscriptions
WITH counts AS (
    SELECT
        entity, record_id, count(*) FILTER (place = 'raw') AS exported,
        count(*) FILTER (place = 'stg') AS staged, count(*) FILTER (place = 'rej') AS rejected
    FROM (
        SELECT 'invoice', 'raw', trim(invoice_id, ' ') FROM raw_invoices
        UNION ALL SELECT 'invoice', 'stg', invoice_id FROM stg_invoices
        UNION ALL SELECT 'invoice', 'rej', invoice_id FROM rej_invoices
        UNION ALL
        SELECT 'subscription', 'raw', trim(subscription_id, ' ') FROM (SELECT DISTINCT * FROM raw_subscriptions)
        UNION ALL SELECT 'subscription', 'stg', subscription_id FROM stg_subscriptions
        UNION ALL SELECT 'subscription', 'rej', subscription_id FROM rej_subscriptions
    ) sightings (entity, place, record_id)
    GROUP BY ALL
)
FROM (
    SELECT
        entity, unnest(['missing', 'extra', 'both']) AS problem, record_id,
        unnest([
            exported - staged - rejected, staged + rejected - exported, if(record_id IS NULL, 0, staged * rejected)
        ]) AS occurrences
    FROM counts
)
WHERE occurrences > 0
