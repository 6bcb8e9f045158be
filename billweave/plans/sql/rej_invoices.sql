-- uses: base_invoices
FROM base_invoices WHERE reject_reason IS NOT NULL
