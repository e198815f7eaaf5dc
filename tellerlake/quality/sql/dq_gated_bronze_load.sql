WITH sizes AS (
    SELECT source_table, count(DISTINCT id) AS rows_checked FROM latest_cells GROUP BY ALL
), errors AS (
    SELECT source_table, count(DISTINCT id) AS bad
    FROM rule_checks
    WHERE broken AND severity = 'ERROR'
    GROUP BY ALL
)
SELECT source_table, rows_checked, coalesce(bad, 0) AS bad_rows,
    if(bad IS NULL, 'SUCCESS', 'FAILED') AS status,
    if(bad IS NULL, rows_checked, 0) AS records_written
FROM sizes
LEFT JOIN errors USING (source_table)
