SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM bronze_streaming_transactions
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts, transaction_id NULLS FIRST, account_id NULLS FIRST, customer_id NULLS FIRST,
        amount NULLS FIRST, currency NULLS FIRST, transaction_type NULLS FIRST, channel NULLS FIRST,
        merchant NULLS FIRST, event_ts
) = 1
