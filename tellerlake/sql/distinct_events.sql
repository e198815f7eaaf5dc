-- Streamed events, each once however often it arrived.
SELECT DISTINCT * EXCLUDE (ingest_ts)
FROM bronze_streaming_transactions
