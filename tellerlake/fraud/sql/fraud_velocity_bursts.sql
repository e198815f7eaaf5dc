SELECT transaction_id, account_id, transaction_ts, count(*) OVER span AS span_transactions,
    sum(amount) OVER span AS span_amount
FROM fact_transactions
WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL
WINDOW span AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW
)
QUALIFY span_transactions >= 5
