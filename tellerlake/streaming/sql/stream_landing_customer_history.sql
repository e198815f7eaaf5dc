WITH openings AS (
    SELECT *, [first_name, last_name, email, phone, kyc_status] AS tracked
    FROM customer_versions
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT * EXCLUDE (created_at, updated_at, tracked), updated_at AS effective_start_ts,
    lead(updated_at, 1, TIMESTAMPTZ '9999-12-31 00:00:00+00') OVER history AS effective_end_ts,
    lead(updated_at) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY updated_at)
