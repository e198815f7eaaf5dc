SELECT 'UNKNOWN_ACCOUNT' AS issue, CAST(transaction_id AS VARCHAR) AS transaction_id, account_id,
    amount, CAST(NULL AS VARCHAR) AS event_id
FROM latest_transactions ANTI JOIN landing_accounts USING (account_id)
UNION ALL
SELECT 'UNREADABLE_AMOUNT', transaction_id, account_id, unreadable_amount, NULL
FROM unified_rows
WHERE unreadable_amount IS NOT NULL
UNION ALL
SELECT DISTINCT 'NO_TRANSACTION_ID', NULL, account_id, CAST(amount AS VARCHAR), event_id
FROM bronze_streaming_transactions
WHERE transaction_id IS NULL
