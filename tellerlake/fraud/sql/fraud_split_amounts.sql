SELECT account_id, CAST(transaction_ts AS DATE) AS transaction_date, transaction_type,
    count(*) AS transactions, sum(amount) AS total_amount, count(DISTINCT channel) AS channels,
    min(transaction_ts) AS first_ts, max(transaction_ts) AS last_ts
FROM fact_transactions
WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount > 50000 AND amount <= 100000
GROUP BY ALL
HAVING count(*) >= 2
