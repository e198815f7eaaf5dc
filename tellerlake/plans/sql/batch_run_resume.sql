SELECT CAST(transaction_ts AS DATE) AS transaction_date, channel,
    count(*) AS total_transactions, sum(amount) AS total_amount
FROM merged_fact
GROUP BY ALL
