WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts)
        + INTERVAL 1800 SECONDS AS follows_pause
    FROM distinct_events
    WHERE account_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY event_ts) AS number
    FROM paused
)
SELECT account_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, sum(amount) AS total_amount
FROM numbered
GROUP BY account_id, number
