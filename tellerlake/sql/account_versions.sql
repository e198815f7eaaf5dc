-- One landed row per account and time of change, with its balance as a number in money.
SELECT * EXCLUDE (ingestion_date),
    CASE WHEN regexp_full_match(balance, '-?[0-9]{1,13}([.][0-9]{1,2})?')
        THEN CAST(balance AS DECIMAL(38, 9)) END AS money
FROM landing_accounts
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id, updated_at
    ORDER BY customer_id DESC, account_type DESC, balance DESC, currency DESC, status DESC,
        opened_date DESC, created_at DESC
) = 1
