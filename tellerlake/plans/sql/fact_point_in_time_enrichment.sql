SELECT transaction_id, transaction_ts, amount, account_sk, account_type,
    a.status AS account_status, customer_sk, kyc_status
FROM fact_transactions f
LEFT JOIN dim_account a ON a.account_id = f.account_id
    AND a.effective_start_ts <= transaction_ts AND transaction_ts < a.effective_end_ts
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
    AND c.effective_start_ts <= transaction_ts AND transaction_ts < c.effective_end_ts
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY a.effective_start_ts DESC, account_sk DESC, c.effective_start_ts DESC, customer_sk DESC
) = 1
