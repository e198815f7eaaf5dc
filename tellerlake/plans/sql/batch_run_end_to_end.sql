SELECT left(sha256('dim_customer~' || customer_id || '~1751364000000000'), 32) AS customer_sk,
    customer_id, first_name || ' ' || last_name AS full_name, kyc_status,
    (SELECT count(*) FROM latest_accounts a WHERE a.customer_id = c.customer_id) AS total_accounts,
    (SELECT sum(money) FROM latest_accounts a WHERE a.customer_id = c.customer_id) AS total_balance,
    (SELECT max(transaction_ts) FROM unified_rows u WHERE u.customer_id = c.customer_id)
        AS last_transaction_ts,
    DATE '2025-07-01' AS snapshot_date
FROM latest_customers c
