-- The first run closes changed versions and inserts new ids. The second inserts the ids that
-- lost all their current versions, and updates every incoming fact row again.
WITH ids AS (
    SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS stored,
        count(d.customer_sk) AS current_rows,
        count(*) FILTER (list_bool_or([
            d.first_name <> s.first_name, d.last_name <> s.last_name, d.email <> s.email,
            d.phone <> s.phone, d.kyc_status <> s.kyc_status
        ])) AS closed
    FROM latest_customers s
    LEFT JOIN dim_customer d ON d.customer_id = s.customer_id AND d.is_current
    GROUP BY s.customer_id
    UNION ALL
    SELECT 'dim_account', (SELECT count(*) FROM dim_account), count(d.account_sk),
        count(*) FILTER (list_bool_or([
            d.customer_id <> s.customer_id, d.account_type <> s.account_type, d.status <> s.status
        ]))
    FROM latest_accounts s
    LEFT JOIN dim_account d ON d.account_id = s.account_id AND d.is_current
    GROUP BY s.account_id
), runs (run_no, table_name, stored, rows_inserted, rows_updated) AS (
    SELECT 1, table_name, stored, count(*) FILTER (current_rows = 0), CAST(sum(closed) AS BIGINT)
    FROM ids GROUP BY table_name, stored
    UNION ALL
    SELECT 2, table_name, stored, count(*) FILTER (closed > 0 AND closed = current_rows), 0
    FROM ids GROUP BY table_name, stored
    UNION ALL
    SELECT 1, 'fact_transactions', (SELECT count(*) FROM fact_transactions),
        count(*) - count(f.silver_load_ts), count(f.silver_load_ts)
    FROM unified_rows LEFT JOIN fact_transactions f USING (transaction_id)
    UNION ALL
    SELECT 2, 'fact_transactions', (SELECT count(*) FROM fact_transactions), 0, count(*)
    FROM unified_rows
)
SELECT run_no, table_name, rows_inserted, rows_updated,
    CAST(stored + sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY run_no) AS BIGINT)
        AS rows_after
FROM runs
