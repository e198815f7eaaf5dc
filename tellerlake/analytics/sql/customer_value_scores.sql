WITH customers AS (
    SELECT customer_id, max(transaction_ts) AS last_transaction_ts, count(*) AS transactions,
        sum(abs(amount)) AS turnover, count(*) OVER () AS n
    FROM posted_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY last_transaction_ts) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY turnover) - 1) // n AS INTEGER) AS value_score
FROM customers
