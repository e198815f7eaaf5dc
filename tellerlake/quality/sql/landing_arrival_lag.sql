WITH marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY source_table, content ORDER BY ingestion_date) = 1 AS is_new,
        ingestion_date > min(ingestion_date) OVER (PARTITION BY source_table) AS is_incremental
    FROM landed_versions
)
SELECT source_table, ingestion_date, count(*) AS row_count,
    count(*) FILTER (is_new) AS new_versions,
    count(*) FILTER (is_new AND is_incremental AND updated_at <= ingestion_date - INTERVAL 14 HOURS)
        AS late_versions,
    count(*) FILTER (is_new AND updated_at IS NULL) AS undated_versions,
    CAST(max(ingestion_date - CAST(updated_at AS DATE)) FILTER (is_new) AS INTEGER) AS max_lag_days
FROM marked
GROUP BY ALL
