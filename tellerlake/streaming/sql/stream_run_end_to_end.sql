WITH newest AS (
    SELECT transaction_id, event_ts AS transaction_ts, channel, amount
    FROM ingested_events
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY event_ts DESC, event_id DESC, account_id DESC, customer_id DESC, amount DESC,
            currency DESC, transaction_type DESC, channel DESC
    ) = 1
)
SELECT CAST(transaction_ts AS DATE) AS transaction_date, channel, count(*) AS total_transactions,
    sum(amount) AS total_amount
FROM (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM fact_transactions ANTI JOIN newest USING (transaction_id)
)
GROUP BY ALL
