-- uses: int_paid_invoices
WITH months AS (
    SELECT invoice_month, plan_name, list(amount_eur ORDER BY amount_eur) AS amounts, count(*) AS n
    FROM int_paid_invoices
    GROUP BY ALL
), gaps AS (
    SELECT now.invoice_month, now.plan_name, abs(
        count(*) FILTER (p.invoice_month = now.invoice_month) OVER at_or_below / now.n
        - count(*) FILTER (p.invoice_month = before.invoice_month) OVER at_or_below / before.n
    ) AS gap
    FROM months now
    JOIN months before
        ON before.plan_name = now.plan_name AND before.invoice_month + INTERVAL 1 MONTH = now.invoice_month
    JOIN int_paid_invoices p
        ON p.plan_name = now.plan_name AND p.invoice_month IN (now.invoice_month, before.invoice_month)
    WINDOW at_or_below AS (PARTITION BY now.invoice_month, now.plan_name ORDER BY amount_eur)
)
SELECT
    invoice_month, plan_name, n AS invoices, list_avg(amounts) AS mean_eur,
    amounts[(50 * n + 99) // 100] AS median_eur, amounts[(99 * n + 99) // 100] AS p99_eur, drift
FROM months
LEFT JOIN (SELECT invoice_month, plan_name, max(gap) AS drift FROM gaps GROUP BY ALL) USING (invoice_month, plan_name)
