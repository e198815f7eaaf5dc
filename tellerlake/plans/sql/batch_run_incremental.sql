WITH early_owners AS (
    SELECT account_id, customer_id
    FROM landing_accounts
    WHERE ingestion_date <= DATE '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, customer_id DESC) = 1
), early_bookings AS (
    SELECT *
    FROM landing_transactions
    WHERE ingestion_date <= DATE '2025-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY updated_at DESC, account_id DESC, transaction_type DESC, amount DESC,
            transaction_ts DESC, channel DESC, status DESC
    ) = 1
), first_day AS (
    SELECT * EXCLUDE (event_id)
    FROM (
        SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, account_id, customer_id, transaction_type,
            CASE WHEN regexp_full_match(amount, '-?[0-9]{1,13}([.][0-9]{1,2})?')
                THEN CAST(amount AS DECIMAL(38, 9)) END AS amount,
            channel, status, transaction_ts, 'BATCH' AS source_system
        FROM early_bookings JOIN early_owners USING (account_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (event_ts, ingest_ts), event_ts AS transaction_ts, 'STREAMING' AS source_system
        FROM bronze_streaming_transactions
        WHERE transaction_id IS NOT NULL AND ingest_ts <= TIMESTAMPTZ '2025-06-30 10:00:00+00'
    )
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY source_system, transaction_ts DESC, event_id DESC, account_id DESC, customer_id DESC,
            amount DESC, currency DESC, transaction_type DESC, channel DESC, merchant DESC
    ) = 1
), states AS (
    SELECT *, 0 AS run FROM fact_transactions
    UNION ALL BY NAME
    SELECT *, 1 AS run, TIMESTAMPTZ '2025-06-30 10:00:00+00' AS silver_load_ts FROM first_day
    UNION ALL BY NAME
    SELECT * EXCLUDE (unreadable_amount), 2 AS run, TIMESTAMPTZ '2025-07-01 10:00:00+00' AS silver_load_ts
    FROM unified_rows
), changes AS (
    SELECT *,
        struct_pack(account_id, customer_id, transaction_type, amount, currency, channel, merchant, status,
            transaction_ts, source_system) AS content
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY transaction_id ORDER BY run)
)
SELECT * EXCLUDE (run, content)
FROM changes
QUALIFY run = max(run) OVER (PARTITION BY transaction_id)
