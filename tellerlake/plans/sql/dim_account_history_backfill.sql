WITH openings AS (
    SELECT *, row(customer_id, account_type, status) AS tracked
    FROM account_versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY updated_at)
)
SELECT account_id, customer_id, account_type, currency, status, opened_date,
    updated_at AS effective_start_ts,
    lead(updated_at, 1, TIMESTAMPTZ '9999-12-31 00:00:00+00') OVER history AS effective_end_ts,
    lead(updated_at) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY account_id ORDER BY updated_at)
