-- The rows of all three landing tables, with all their source columns as one text in content.
SELECT 'customers' AS source_table, customer_id AS id, updated_at, ingestion_date,
    CAST(json_array(*COLUMNS(* EXCLUDE (ingestion_date))) AS VARCHAR) AS content
FROM landing_customers
UNION ALL
SELECT 'accounts', account_id, updated_at, ingestion_date,
    CAST(json_array(*COLUMNS(* EXCLUDE (ingestion_date))) AS VARCHAR)
FROM landing_accounts
UNION ALL
SELECT 'transactions', transaction_id, updated_at, ingestion_date,
    CAST(json_array(*COLUMNS(* EXCLUDE (ingestion_date))) AS VARCHAR)
FROM landing_transactions
