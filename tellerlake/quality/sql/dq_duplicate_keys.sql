WITH marked AS (
    SELECT *, max(updated_at) OVER (PARTITION BY source_table, id) AS newest FROM landed_versions
)
SELECT source_table, id AS key_value, count(*) AS row_count, count(DISTINCT content) AS versions,
    newest AS last_updated_at,
    count(DISTINCT content) FILTER (updated_at IS NOT DISTINCT FROM newest) > 1 AS ambiguous
FROM marked
GROUP BY source_table, id, newest
HAVING count(*) > 1
