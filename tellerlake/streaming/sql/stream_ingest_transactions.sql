SELECT * EXCLUDE (message_id) FROM ingested_events
