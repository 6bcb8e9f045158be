-- uses: paid_invoice_copies, invoice_copy_dates
SELECT
    d.snapshot_date, previous_date, revenue_month, plan_name,
    sum(if(p.snapshot_date = previous_date, amount_eur, 0))::DECIMAL(18, 2) AS previous_eur,
    sum(if(p.snapshot_date = d.snapshot_date, amount_eur, 0))::DECIMAL(18, 2) AS restated_eur,
    (restated_eur - previous_eur)::DECIMAL(18, 2) AS change_eur
FROM paid_invoice_copies p
JOIN (SELECT *, unnest([snapshot_date, previous_date]) AS copied_on FROM invoice_copy_dates) d
    ON p.snapshot_date = copied_on
WHERE revenue_month < date_trunc('month', previous_date)
GROUP BY d.snapshot_date, previous_date, revenue_month, plan_name
HAVING change_eur <> 0
