WITH compared AS (
    SELECT d.*, d.is_current AND list_bool_or([
        d.customer_id <> s.customer_id, d.account_type <> s.account_type, d.status <> s.status,
        false
    ]) AS closes
    FROM dim_account d
    LEFT JOIN latest_accounts s USING (account_id)
)
SELECT * EXCLUDE (closes) REPLACE (
    if(closes, TIMESTAMPTZ '2025-07-01 10:00:00+00', effective_end_ts) AS effective_end_ts,
    is_current AND NOT closes AS is_current
)
FROM compared
UNION ALL
SELECT left(sha256('dim_account~' || account_id || '~1751364000000000'), 32),
    * EXCLUDE (balance, money, created_at, updated_at),
    TIMESTAMPTZ '2025-07-01 10:00:00+00', TIMESTAMPTZ '9999-12-31 00:00:00+00', true
FROM latest_accounts
WHERE account_id NOT IN (SELECT account_id FROM dim_account WHERE is_current)
