SELECT if(stored < current, 'missing', 'extra') AS problem, customer_id, abs(stored - current) AS occurrences
FROM (
    SELECT
        trim(customer_id, ' ') AS customer_id,
        count(*) FILTER (snapshot_date = (SELECT min(snapshot_date) FROM customer_snapshots)) AS stored,
        count(*) FILTER (snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshots)) AS current
    FROM (SELECT DISTINCT * FROM customer_snapshots)
    GROUP BY 1
)
WHERE stored <> current
