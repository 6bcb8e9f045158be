-- uses: warehouse_check_results
SELECT
    ifnull(r.suite, 'all') AS suite,
    count(*) AS checks,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'error') AS failed,
    sum(failures)::BIGINT AS violations,
    failed = 0 AS ok
FROM warehouse_check_results r
GROUP BY ROLLUP (r.suite)
