SELECT ingestion_date, * EXCLUDE (ingestion_date),
    CASE WHEN ingestion_date < DATE '2025-06-01' THEN 1 ELSE 2 END AS load_no
FROM landing_transactions
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, transaction_id
    ORDER BY updated_at DESC, account_id DESC, transaction_type DESC, amount DESC,
        transaction_ts DESC, channel DESC, status DESC, created_at DESC
) = 1
