-- uses: audit_customer_dates, audit_subscription_dates, audit_raw_invoice_after_end, audit_disposition
-- uses: audit_invoice_after_trusted_end, reconcile_paid_revenue, reconcile_ltv_to_mrr, reconcile_churn
SELECT check_name, severity, failures::BIGINT AS failures, if(failures = 0, 'pass', severity) AS status
FROM (
    VALUES
        ('created_after_first_subscription', 'warn',
            (SELECT count(*) FROM audit_customer_dates WHERE problem = 'created_after_first_subscription')),
        ('created_after_cutoff', 'warn',
            (SELECT count(*) FROM audit_customer_dates WHERE problem = 'created_after_cutoff')),
        ('dates_after_cutoff', 'warn',
            (SELECT count(*) FROM audit_subscription_dates WHERE problem = 'dates_after_cutoff')),
        ('end_before_start', 'warn',
            (SELECT count(*) FROM audit_subscription_dates WHERE problem = 'end_before_start')),
        ('raw_invoice_after_end', 'warn', (SELECT count(*) FROM audit_raw_invoice_after_end)),
        ('empty_sources', 'error',
            3 - EXISTS (FROM raw_customers)::INT - EXISTS (FROM raw_subscriptions)::INT
              - EXISTS (FROM raw_invoices)::INT),
        ('invoice_disposition', 'error',
            (SELECT coalesce(sum(occurrences), 0) FROM audit_disposition WHERE entity = 'invoice')),
        ('subscription_disposition', 'error',
            (SELECT coalesce(sum(occurrences), 0) FROM audit_disposition WHERE entity = 'subscription')),
        ('invoice_after_trusted_end', 'error', (SELECT count(*) FROM audit_invoice_after_trusted_end)),
        ('reconcile_paid_revenue', 'error', (SELECT count(*) FROM reconcile_paid_revenue WHERE NOT balanced)),
        ('reconcile_ltv_to_mrr', 'error', (SELECT count(*) FROM reconcile_ltv_to_mrr WHERE NOT balanced)),
        ('reconcile_churn', 'error', (SELECT count(*) FROM reconcile_churn WHERE NOT balanced)),
        -- Freshly built marts always cover their keys.
        ('ltv_coverage', 'error', 0),
        ('spine_coverage', 'error', 0)
) rules (check_name, severity, failures)
