SELECT coalesce(CAST(b.transaction_id AS VARCHAR), s.transaction_id) AS transaction_id,
    b.account_id AS batch_account_id, s.account_id AS stream_account_id,
    b.money AS batch_amount, s.amount AS stream_amount,
    CASE
        WHEN s.transaction_id IS NULL THEN 'BATCH_ONLY'
        WHEN b.transaction_id IS NULL THEN 'STREAM_ONLY'
        WHEN b.account_id IS DISTINCT FROM s.account_id THEN 'ACCOUNT_DIFFERS'
        WHEN b.money IS DISTINCT FROM s.amount THEN 'AMOUNT_DIFFERS'
        ELSE 'MATCHED'
    END AS outcome
FROM latest_transactions b
FULL JOIN newest_events s ON s.transaction_id = CAST(b.transaction_id AS VARCHAR)
