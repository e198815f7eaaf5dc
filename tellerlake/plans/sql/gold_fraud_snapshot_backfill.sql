SELECT CAST(day AS DATE) AS snapshot_date, account_id, count(*) AS suspicious_txn_count,
    sum(amount) AS suspicious_amount, CAST(min(silver_load_ts) AS DATE) = day AS newly_flagged
FROM fact_transactions
JOIN generate_series(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) AS days (day)
    ON CAST(silver_load_ts AS DATE) <= day
WHERE amount > 100000
GROUP BY day, account_id
