-- Without error_message, whose wording is free.
WITH cells AS (
    SELECT 'customers' AS source_table, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_customers)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), known AS (
    SELECT source_table, name, count(*) AS all_rows, count(DISTINCT [cell]) AS keys
    FROM cells
    WHERE name <> 'ingestion_date'
    GROUP BY ALL
)
SELECT '20250701100000' AS run_id, c.source_table, target_table,
    CASE WHEN k.name IS NULL THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    coalesce(k.all_rows, 0) AS records_read, coalesce(k.keys, 0) AS records_written
FROM table_ingestion_config c
LEFT JOIN known w ON w.source_table = c.source_table AND w.name = c.watermark_column
LEFT JOIN known k ON k.source_table = w.source_table AND k.name = c.primary_key
    AND source_path = 'landing/' || k.source_table || '/'
WHERE is_active AND target_dataset = 'banking_bronze'
