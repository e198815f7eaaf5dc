WITH versions AS (
    SELECT *
    FROM landing_transactions
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, updated_at
        ORDER BY account_id DESC, transaction_type DESC, amount DESC, transaction_ts DESC,
            channel DESC, status DESC
    ) = 1
), steps AS (
    SELECT channel, lag(status) OVER history AS from_status, status AS to_status,
        (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER history)) / 1e6 AS duration
    FROM versions
    WINDOW history AS (PARTITION BY transaction_id ORDER BY updated_at)
)
SELECT channel, from_status, to_status, count(*) AS transitions, avg(duration) AS mean_seconds,
    median(duration) AS median_seconds, max(duration) AS max_seconds
FROM steps
WHERE duration IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
