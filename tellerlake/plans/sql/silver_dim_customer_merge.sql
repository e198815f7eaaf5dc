WITH compared AS (
    SELECT d.*, d.is_current AND list_bool_or([
        d.first_name <> s.first_name, d.last_name <> s.last_name, d.email <> s.email,
        d.phone <> s.phone, d.kyc_status <> s.kyc_status, false
    ]) AS closes
    FROM dim_customer d
    LEFT JOIN latest_customers s USING (customer_id)
)
SELECT * EXCLUDE (closes) REPLACE (
    if(closes, TIMESTAMPTZ '2025-07-01 10:00:00+00', effective_end_ts) AS effective_end_ts,
    is_current AND NOT closes AS is_current
)
FROM compared
UNION ALL
SELECT left(sha256('dim_customer~' || customer_id || '~1751364000000000'), 32),
    * EXCLUDE (created_at, updated_at),
    TIMESTAMPTZ '2025-07-01 10:00:00+00', TIMESTAMPTZ '9999-12-31 00:00:00+00', true
FROM latest_customers
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_current)
