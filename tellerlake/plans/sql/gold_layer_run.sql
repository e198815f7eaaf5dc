WITH snapshots (mart, row_count) AS (
    SELECT 'customer_360', count(*) FROM dim_customer WHERE is_current
    UNION ALL
    SELECT 'daily_account_balance', count(*)
    FROM dim_account SEMI JOIN landing_accounts USING (account_id) WHERE is_current
    UNION ALL
    SELECT 'fraud_indicators', count(DISTINCT [account_id])
    FROM fact_transactions WHERE amount > 100000
)
SELECT mart, unnest([DATE '2025-07-01', DATE '2025-07-02']) AS partition_date, row_count
FROM snapshots
WHERE row_count > 0
UNION ALL
SELECT 'daily_transaction_summary', CAST(transaction_ts AS DATE), count(DISTINCT [channel])
FROM fact_transactions
GROUP BY ALL
