WITH spans (table_name, key_value, starts, ends, is_current) AS (
    SELECT 'dim_customer', customer_id, effective_start_ts, effective_end_ts, is_current
    FROM dim_customer
    UNION ALL
    SELECT 'dim_account', account_id, effective_start_ts, effective_end_ts, is_current
    FROM dim_account
), compared AS (
    SELECT *, max(ends) OVER (
        PARTITION BY table_name, key_value ORDER BY starts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM spans
)
SELECT table_name, key_value, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (starts > covered) AS gap_count,
    count(*) FILTER (starts < covered) AS overlap_count,
    count(*) FILTER (ends <= starts OR is_current <> (ends = TIMESTAMPTZ '9999-12-31 00:00:00+00'))
        AS bad_rows
FROM compared
GROUP BY table_name, key_value
HAVING current_rows <> 1 OR gap_count + overlap_count + bad_rows > 0
