-- One landed row per customer and time of change.
SELECT * EXCLUDE (ingestion_date)
FROM landing_customers
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY first_name DESC, last_name DESC, date_of_birth DESC, email DESC, phone DESC,
        kyc_status DESC, created_at DESC
) = 1
