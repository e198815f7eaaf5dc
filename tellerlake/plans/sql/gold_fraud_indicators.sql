SELECT account_id, count(*) AS suspicious_txn_count, sum(amount) AS suspicious_amount,
    'HIGH_VALUE_TXNS' AS flag_reason, DATE '2025-07-01' AS snapshot_date
FROM fact_transactions
WHERE amount > 100000
GROUP BY ALL
