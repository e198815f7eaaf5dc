SELECT CAST(transaction_ts AS DATE) AS transaction_date, count(*) AS row_count,
    count(DISTINCT account_id) AS accounts, min(account_id) AS min_account_id,
    max(account_id) AS max_account_id, sum(amount) AS total_amount,
    max(silver_load_ts) AS last_load_ts
FROM fact_transactions
GROUP BY ALL
