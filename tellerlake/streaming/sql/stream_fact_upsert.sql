WITH candidates AS (
    SELECT * FROM fact_transactions
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_id, event_ts, ingest_ts), event_ts AS transaction_ts,
        'STREAMING' AS source_system, ingest_ts AS silver_load_ts
    FROM bronze_streaming_transactions
    WHERE transaction_id IS NOT NULL
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY source_system = 'BATCH' DESC, transaction_ts DESC, silver_load_ts DESC,
        account_id DESC, customer_id DESC, transaction_type DESC, amount DESC, currency DESC,
        channel DESC, merchant DESC, status DESC, source_system DESC
) = 1
