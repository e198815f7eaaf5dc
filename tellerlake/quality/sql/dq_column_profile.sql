WITH cells AS (
    SELECT 'customers' AS source_table, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transactions', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landing_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, NOT regexp_matches(column_name, '_(id|at|ts)$|date') AS is_text FROM cells
)
SELECT source_table, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN CAST(max(length(cell)) AS INTEGER) END AS max_length,
    CASE WHEN column_name IN ('amount', 'balance')
        THEN count(*) FILTER (NOT regexp_full_match(cell, '-?[0-9]{1,13}([.][0-9]{1,2})?'))
    END AS unreadable_count
FROM typed
GROUP BY source_table, column_name, is_text
