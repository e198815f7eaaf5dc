SELECT account_sk, account_id, d.customer_id, money AS balance, DATE '2025-07-01' AS balance_date
FROM dim_account d
JOIN latest_accounts USING (account_id)
WHERE is_current
