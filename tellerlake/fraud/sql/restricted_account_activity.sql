SELECT transaction_id, t.account_id, transaction_ts, t.money AS amount, a.customer_id,
    a.status AS account_status, kyc_status
FROM latest_transactions t
ASOF JOIN account_versions a ON a.account_id = t.account_id AND transaction_ts >= a.updated_at
ASOF LEFT JOIN customer_versions c
    ON c.customer_id = a.customer_id AND transaction_ts >= c.updated_at
WHERE t.status = 'SUCCESS' AND (a.status = 'CLOSED' OR kyc_status = 'REJECTED')
