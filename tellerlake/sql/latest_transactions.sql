-- Each transaction's latest landed row, with its amount as a number in money.
SELECT * EXCLUDE (ingestion_date),
    CASE WHEN regexp_full_match(amount, '-?[0-9]{1,13}([.][0-9]{1,2})?')
        THEN CAST(amount AS DECIMAL(38, 9)) END AS money
FROM landing_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC, account_id DESC, transaction_type DESC, amount DESC,
        transaction_ts DESC, channel DESC, status DESC, created_at DESC
) = 1
