SELECT transaction_id, account_id, transaction_ts, signed_amount,
    row_number() OVER ledger AS entry_no, sum(signed_amount) OVER ledger AS running_net
FROM posted_rows
WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id)
