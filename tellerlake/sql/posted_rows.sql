-- The fact rows that move money.
SELECT *, CASE transaction_type WHEN 'CREDIT' THEN amount ELSE -amount END AS signed_amount
FROM fact_transactions
WHERE coalesce(status, 'SUCCESS') = 'SUCCESS' AND transaction_type IN ('CREDIT', 'DEBIT')
    AND account_id IS NOT NULL AND amount IS NOT NULL AND transaction_ts IS NOT NULL
