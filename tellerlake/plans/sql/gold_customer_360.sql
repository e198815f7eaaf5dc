WITH held AS (
    SELECT customer_id, account_id FROM dim_account WHERE is_current
)
SELECT customer_sk, customer_id, first_name || ' ' || last_name AS full_name, kyc_status,
    (SELECT count(*) FROM held WHERE held.customer_id = c.customer_id) AS total_accounts,
    (
        SELECT sum(money)
        FROM (SELECT DISTINCT * FROM held) h JOIN latest_accounts USING (account_id)
        WHERE h.customer_id = c.customer_id
    ) AS total_balance,
    (SELECT max(transaction_ts) FROM fact_transactions f WHERE f.customer_id = c.customer_id)
        AS last_transaction_ts,
    DATE '2025-07-01' AS snapshot_date
FROM dim_customer c
WHERE is_current
