WITH activity AS (
    SELECT account_id, max(transaction_ts) AS last_transaction_ts
    FROM fact_transactions
    WHERE transaction_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY ALL
)
SELECT account_sk, account_id, customer_id, account_type, last_transaction_ts,
    CAST(DATE '2025-04-01' - coalesce(CAST(last_transaction_ts AS DATE), opened_date) AS INTEGER)
        AS idle_days
FROM dim_account
LEFT JOIN activity USING (account_id)
WHERE is_current AND status = 'ACTIVE' AND idle_days > 60
