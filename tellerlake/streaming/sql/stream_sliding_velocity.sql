WITH windowed AS (
    SELECT account_id, amount,
        date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM distinct_events
    WHERE account_id IS NOT NULL
)
SELECT account_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
    count(*) AS event_count, sum(amount) AS total_amount, max(amount) AS max_amount
FROM windowed
GROUP BY ALL
HAVING count(*) >= 5
