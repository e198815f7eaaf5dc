SELECT e.transaction_id, event_ts, min(updated_at) AS confirmed_ts,
    count(updated_at) > 0 AS is_confirmed
FROM bronze_streaming_transactions e
LEFT JOIN landing_transactions t ON CAST(t.transaction_id AS VARCHAR) = e.transaction_id
    AND status = 'SUCCESS'
    AND updated_at BETWEEN event_ts - INTERVAL 5 MINUTES AND event_ts + INTERVAL 24 HOURS
WHERE regexp_full_match(e.transaction_id, '[0-9]+')
GROUP BY ALL
