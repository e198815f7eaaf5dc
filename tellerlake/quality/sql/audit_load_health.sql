WITH targets AS (
    SELECT target_table,
        min(CASE expected_frequency WHEN 'HOURLY' THEN 1 WHEN 'DAILY' THEN 24 END) AS allowed_hours
    FROM table_ingestion_config
    WHERE is_active
    GROUP BY ALL
), attempts AS (
    SELECT target_table, run_id, bool_or(status = 'SUCCESS') AS succeeded,
        max(end_ts) FILTER (status = 'SUCCESS') AS success_ts
    FROM ingestion_audit_log
    GROUP BY ALL
), ordered AS (
    SELECT *, bool_or(succeeded) OVER (PARTITION BY target_table ORDER BY run_id DESC) AS recovered
    FROM attempts
)
SELECT target_table, count(run_id) AS runs, count(*) FILTER (NOT succeeded) AS failed_runs,
    count(*) FILTER (NOT recovered) AS failure_streak, max(success_ts) AS last_success_ts,
    CASE WHEN allowed_hours IS NOT NULL THEN coalesce(
        max(success_ts) + to_hours(allowed_hours) < TIMESTAMPTZ '2025-07-01 10:00:00+00', true
    ) END AS is_stale
FROM targets
LEFT JOIN ordered USING (target_table)
GROUP BY target_table, allowed_hours
