SELECT CAST(grouping(month_start, channel, transaction_type) AS INTEGER) AS rolled_up,
    month_start, channel, transaction_type, count(*) AS total_transactions,
    sum(amount) AS total_amount, count(DISTINCT account_id) AS accounts
FROM (
    SELECT *, CAST(date_trunc('month', transaction_ts) AS DATE) AS month_start
    FROM fact_transactions
)
GROUP BY CUBE (month_start, channel, transaction_type)
HAVING count(*) > 0
