-- uses: raw_cells, source_checks
SELECT source_table, record_id, c.column_name, rule_name, raw_value
FROM raw_cells c
JOIN source_checks k ON k.relation_name = c.source_table AND k.column_name = c.column_name
WHERE CASE rule_name
    WHEN 'not_null' THEN raw_value IS NULL
    WHEN 'valid_email' THEN NOT regexp_full_match(raw_value, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')
    WHEN 'positive' THEN try_cast(raw_value AS DOUBLE) <= 0
END
