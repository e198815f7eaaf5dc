SELECT transaction_id, account_id, amount, transaction_ts,
    lag(transaction_id) OVER charge AS previous_transaction_id,
    lag(transaction_ts) OVER charge AS previous_ts
FROM posted_rows
WHERE transaction_type = 'DEBIT' AND amount > 0
WINDOW charge AS (
    PARTITION BY account_id, amount, currency, channel, merchant
    ORDER BY transaction_ts, transaction_id
)
QUALIFY transaction_ts <= previous_ts + INTERVAL 60 SECONDS
