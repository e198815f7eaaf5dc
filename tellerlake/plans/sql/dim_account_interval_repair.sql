WITH kept AS (
    SELECT *
    FROM dim_account
    QUALIFY row_number() OVER (
        PARTITION BY account_id, effective_start_ts ORDER BY effective_end_ts DESC, account_sk DESC
    ) = 1
), chained AS (
    SELECT *,
        lead(effective_start_ts) OVER (PARTITION BY account_id ORDER BY effective_start_ts) AS next
    FROM kept
)
SELECT * EXCLUDE (next) REPLACE (
    coalesce(next, effective_end_ts) AS effective_end_ts,
    next IS NULL AND effective_end_ts = TIMESTAMPTZ '9999-12-31 00:00:00+00' AS is_current
)
FROM chained
