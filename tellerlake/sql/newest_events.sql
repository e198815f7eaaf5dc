-- The newest streamed event of each transaction.
SELECT *
FROM bronze_streaming_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_ts DESC, event_id DESC, account_id DESC, customer_id DESC, amount DESC,
        currency DESC, transaction_type DESC, channel DESC, merchant DESC
) = 1
