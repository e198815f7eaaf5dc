-- The valid messages that came in time and first of their event id and minute.
SELECT * EXCLUDE (payload, reason, publish_ts), publish_ts AS ingest_ts
FROM judged_messages
WHERE reason IS NULL AND publish_ts < date_trunc('minute', event_ts) + INTERVAL 360 SECONDS
QUALIFY row_number() OVER (
    PARTITION BY event_id, CASE WHEN event_id IS NULL THEN message_id END,
        date_trunc('minute', event_ts)
    ORDER BY publish_ts, message_id
) = 1
