WITH dated AS (
    SELECT channel, CAST(transaction_ts AS DATE) AS day, status
    FROM fact_transactions
    WHERE channel IS NOT NULL AND transaction_ts IS NOT NULL
), calendar AS (
    SELECT channel,
        CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS transaction_date,
        min(day) AS first_day
    FROM dated
    GROUP BY channel
), aged AS (
    SELECT *, transaction_date - day AS age FROM calendar JOIN dated USING (channel) WHERE age >= 0
)
SELECT channel, transaction_date, count(*) FILTER (age = 0) AS transactions,
    count(*) FILTER (age < 7) AS transactions_7d,
    CASE WHEN transaction_date - 7 >= first_day
        THEN count(*) FILTER (age = 0) - count(*) FILTER (age = 7) END AS week_change,
    count(*) FILTER (age < 7 AND status = 'FAILED') / nullif(count(status) FILTER (age < 7), 0)
        AS failure_rate_7d
FROM aged
GROUP BY channel, transaction_date, first_day
