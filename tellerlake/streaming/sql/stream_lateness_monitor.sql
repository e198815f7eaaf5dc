WITH timed AS (
    SELECT *, epoch_us(ingest_ts) - epoch_us(date_trunc('minute', event_ts)) - 60000000 AS overdue
    FROM bronze_streaming_transactions
)
SELECT date_trunc('hour', ingest_ts) AS ingest_hour, count(*) FILTER (overdue < 0) AS on_time,
    count(*) FILTER (overdue >= 0 AND overdue < 300000000) AS late_allowed,
    count(*) FILTER (overdue >= 300000000) AS too_late,
    max(epoch_us(ingest_ts) - epoch_us(event_ts)) AS max_delay_micros
FROM timed
GROUP BY ALL
