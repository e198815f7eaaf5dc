WITH spending AS (
    SELECT CAST(date_trunc('month', transaction_ts) AS DATE) AS month_start,
        translate(trim(merchant, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS name,
        sum(amount) AS spend, count(*) AS transactions, count(DISTINCT customer_id) AS customers
    FROM fact_transactions
    WHERE transaction_type = 'DEBIT' AND amount > 0 AND transaction_ts IS NOT NULL AND name <> ''
    GROUP BY ALL
)
SELECT month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY spend DESC, name) AS INTEGER) AS place,
    name AS merchant, spend, transactions, customers,
    CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY month_start) AS DOUBLE) AS spend_share
FROM spending
QUALIFY place <= 10
