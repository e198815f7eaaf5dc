WITH in_time AS (
    SELECT DISTINCT * EXCLUDE (ingest_ts), date_trunc('minute', event_ts) AS window_start
    FROM bronze_streaming_transactions
    WHERE ingest_ts < date_trunc('minute', event_ts) + INTERVAL 360 SECONDS
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, channel,
    count(*) AS event_count, sum(amount) AS total_amount
FROM in_time
GROUP BY ALL
