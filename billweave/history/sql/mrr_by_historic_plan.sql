-- uses: paid_invoice_copies, subscription_history
SELECT
    revenue_month, p.plan_name AS current_plan, ifnull(h.plan_name, 'unknown') AS historic_plan,
    count(*) AS paid_invoices, sum(amount_eur)::DECIMAL(18, 2) AS mrr_eur
FROM paid_invoice_copies p
LEFT JOIN subscription_history h ON h.subscription_id = p.subscription_id
    AND valid_from <= invoice_date AND invoice_date < ifnull(valid_to, DATE 'infinity')
WHERE snapshot_date = (SELECT max(snapshot_date) FROM invoice_snapshots)
GROUP BY ALL
