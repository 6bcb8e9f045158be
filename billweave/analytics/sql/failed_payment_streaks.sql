-- uses: stg_invoices
WITH entries AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY subscription_id ORDER BY invoice_date, invoice_id, status) AS place,
        place - row_number() OVER (PARTITION BY subscription_id, status ORDER BY invoice_date, invoice_id) AS run,
        count(*) OVER (PARTITION BY subscription_id) AS last_place
    FROM (SELECT DISTINCT subscription_id, invoice_date, invoice_id, status FROM stg_invoices)
    WHERE invoice_id IS NOT NULL AND status IN ('paid', 'failed') AND invoice_date <= DATE '2026-07-28'
)
SELECT
    subscription_id, arg_min(invoice_id, place) AS first_invoice_id, min(invoice_date) AS first_date,
    max(invoice_date) AS last_date, count(*) AS failed_invoices, max(place) < last_place AS recovered
FROM entries
WHERE status = 'failed'
GROUP BY subscription_id, run, last_place
HAVING failed_invoices >= 2
