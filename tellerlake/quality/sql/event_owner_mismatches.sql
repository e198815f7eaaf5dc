SELECT e.account_id, e.customer_id AS event_customer_id, a.customer_id AS owner_customer_id,
    count(*) AS event_count, sum(amount) AS total_amount, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM distinct_events e
ASOF JOIN account_versions a ON a.account_id = e.account_id AND e.event_ts >= a.updated_at
WHERE e.customer_id <> a.customer_id
GROUP BY ALL
