-- Every value of every latest landed row, as text.
SELECT 'customers' AS source_table, *
FROM (SELECT customer_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM latest_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'accounts', *
FROM (SELECT account_id AS id, CAST(COLUMNS(* EXCLUDE (money)) AS VARCHAR) FROM latest_accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
UNION ALL
SELECT 'transactions', *
FROM (
    SELECT transaction_id AS id, CAST(COLUMNS(* EXCLUDE (money)) AS VARCHAR)
    FROM latest_transactions
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
