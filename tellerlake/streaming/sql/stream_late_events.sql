SELECT * EXCLUDE (payload, reason, publish_ts, message_id), publish_ts AS ingest_ts, message_id
FROM judged_messages
WHERE reason IS NULL AND publish_ts >= date_trunc('minute', event_ts) + INTERVAL 360 SECONDS
