-- uses: fct_mrr_monthly_by_plan
FROM fct_mrr_monthly_by_plan WHERE paid_invoices > 0
