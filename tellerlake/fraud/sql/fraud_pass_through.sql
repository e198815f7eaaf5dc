SELECT c.transaction_id, c.account_id, c.transaction_ts, c.amount, count(*) AS debit_count,
    sum(d.amount) AS debit_amount, max(d.transaction_ts) AS last_debit_ts
FROM posted_rows c
JOIN posted_rows d ON d.account_id = c.account_id AND d.transaction_ts > c.transaction_ts
    AND d.transaction_ts <= c.transaction_ts + INTERVAL 24 HOURS
WHERE c.transaction_type = 'CREDIT' AND c.amount > 100000
    AND d.transaction_type = 'DEBIT' AND d.amount > 0
GROUP BY c.transaction_id, c.account_id, c.transaction_ts, c.amount
HAVING 10 * sum(d.amount) >= 9 * c.amount
