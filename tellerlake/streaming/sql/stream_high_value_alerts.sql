WITH accounts AS (
    SELECT DISTINCT ON (account_id) account_id, account_type, status AS account_status
    FROM dim_account
    WHERE is_current
    ORDER BY effective_start_ts DESC, account_sk DESC
), customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, kyc_status
    FROM dim_customer
    WHERE is_current
    ORDER BY effective_start_ts DESC, customer_sk DESC
)
SELECT event_id, transaction_id, account_id, customer_id, amount, event_ts, account_type,
    account_status, kyc_status
FROM distinct_events
LEFT JOIN accounts USING (account_id)
LEFT JOIN customers USING (customer_id)
WHERE amount > 100000
