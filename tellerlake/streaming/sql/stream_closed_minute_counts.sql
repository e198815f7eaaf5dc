SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(DISTINCT event_id) AS event_count,
    window_start + INTERVAL 7 MINUTES <= max(window_start) OVER () AS is_closed
FROM (SELECT *, date_trunc('minute', event_ts) AS window_start FROM bronze_streaming_transactions)
WHERE event_id IS NOT NULL
    AND ingest_ts < window_start + INTERVAL 6 MINUTES
    AND event_ts <= ingest_ts + INTERVAL 1 MINUTE
GROUP BY window_start
