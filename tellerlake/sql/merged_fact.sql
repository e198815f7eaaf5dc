-- The fact after the run of 2025-07-01.
SELECT * EXCLUDE (unreadable_amount), TIMESTAMPTZ '2025-07-01 10:00:00+00' AS silver_load_ts
FROM unified_rows
UNION ALL BY NAME
SELECT * FROM fact_transactions ANTI JOIN unified_rows USING (transaction_id)
