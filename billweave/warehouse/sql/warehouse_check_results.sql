-- uses: source_checks, staging_checks, mart_checks, business_rule_checks
SELECT
    suite, relation_name || '.' || column_name || '.' || rule_name AS check_name, severity, rows_checked, failures,
    status
FROM (
    SELECT 'source_checks' AS suite, 'warn' AS severity, * FROM source_checks
    UNION ALL SELECT 'staging_checks', 'error', * FROM staging_checks
    UNION ALL SELECT 'mart_checks', 'error', * FROM mart_checks
)
UNION ALL BY NAME
SELECT 'business_rule_checks' AS suite, * FROM business_rule_checks
