SELECT message_id, publish_ts, payload, reason
FROM judged_messages
WHERE reason IS NOT NULL
