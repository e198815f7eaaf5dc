SELECT transaction_id, account_id, transaction_ts, amount, count(*) OVER history AS history_count,
    avg(amount) OVER history AS history_mean
FROM fact_transactions
WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount > 0
WINDOW history AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_ts)
    RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 5 AND amount * history_count > 10 * sum(amount) OVER history
