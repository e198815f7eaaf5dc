SELECT account_id, count(*) AS event_count,
    coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS credits,
    coalesce(sum(amount) FILTER (transaction_type = 'DEBIT'), 0) AS debits,
    count(*) FILTER (amount > 100000) AS high_value_count, max(event_ts) AS last_event_ts,
    first(channel ORDER BY event_ts DESC, channel DESC) AS last_channel
FROM distinct_events
WHERE account_id IS NOT NULL
GROUP BY ALL
