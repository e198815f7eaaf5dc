WITH sizes (source_table, all_rows, ids) AS (
    SELECT 'customers', count(*), count(DISTINCT customer_id) FROM landing_customers
    UNION ALL SELECT 'accounts', count(*), count(DISTINCT account_id) FROM landing_accounts
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT transaction_id) FROM landing_transactions
), stopped AS (
    SELECT *, (SELECT max(run_id) FROM ingestion_audit_log) AS run_id FROM sizes
), finished AS (
    SELECT DISTINCT run_id, source_table, 'SKIPPED' AS skipped
    FROM ingestion_audit_log
    WHERE status = 'SUCCESS'
)
SELECT source_table, run_id, coalesce(skipped, 'LOADED') AS outcome,
    CASE WHEN skipped IS NULL THEN all_rows END AS records_read,
    CASE WHEN skipped IS NULL THEN ids END AS records_written
FROM stopped
LEFT JOIN finished USING (run_id, source_table)
