WITH lines AS (
    SELECT DISTINCT source_table, column_name, rule_type, rule_value, severity, NULL AS broken
    FROM data_quality_rules
    WHERE is_active
    UNION ALL
    SELECT source_table, column_name, rule_type, rule_value, severity, broken FROM rule_checks
)
SELECT * EXCLUDE (broken), nullif(count(broken), 0) AS rows_checked,
    CAST(sum(CAST(broken AS INTEGER)) AS BIGINT) AS violations,
    CASE bool_or(broken) WHEN true THEN 'FAIL' WHEN false THEN 'PASS' ELSE 'INVALID' END AS outcome
FROM lines
GROUP BY ALL
