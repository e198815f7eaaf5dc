SELECT table_name, CAST(ts AS DATE) AS activity_date, account_id, count(*) AS row_count,
    sum(amount) AS total_amount, max(ts) AS last_ts
FROM (
    SELECT 'fact_transactions' AS table_name, transaction_ts AS ts, account_id, amount FROM fact_transactions
    UNION ALL
    SELECT 'bronze_streaming_transactions', event_ts, account_id, amount FROM bronze_streaming_transactions
)
WHERE ts >= TIMESTAMPTZ '2025-03-29 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-05 00:00:00+00'
GROUP BY ALL
