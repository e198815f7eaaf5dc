-- One incoming fact row per transaction: the core system's, or else the newest event's.
WITH core AS (
    SELECT CAST(t.transaction_id AS VARCHAR) AS transaction_id, account_id, a.customer_id,
        t.transaction_type, t.money AS amount, CAST(NULL AS VARCHAR) AS currency, t.channel,
        CAST(NULL AS VARCHAR) AS merchant, t.status, t.transaction_ts, 'BATCH' AS source_system,
        CASE WHEN t.money IS NULL THEN t.amount END AS unreadable_amount
    FROM latest_transactions t
    JOIN latest_accounts a USING (account_id)
)
SELECT * FROM core
UNION ALL BY NAME
SELECT * EXCLUDE (event_id, event_ts, ingest_ts), event_ts AS transaction_ts,
    'STREAMING' AS source_system
FROM newest_events
ANTI JOIN core USING (transaction_id)
