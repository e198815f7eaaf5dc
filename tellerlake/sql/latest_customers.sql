-- Each customer's latest landed row.
SELECT * EXCLUDE (ingestion_date)
FROM landing_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, first_name DESC, last_name DESC, date_of_birth DESC, email DESC,
        phone DESC, kyc_status DESC, created_at DESC
) = 1
