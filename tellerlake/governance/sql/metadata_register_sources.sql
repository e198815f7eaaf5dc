WITH proposed AS (
    SELECT source AS source_system, table_name AS source_table, primary_key, watermark_column, is_active,
        concat_ws(',', CASE WHEN source IS NULL THEN 'source_system' END,
            CASE WHEN table_name IS NULL THEN 'source_table' END,
            CASE WHEN primary_key IS NULL THEN 'primary_key' END,
            CASE WHEN is_active IS NULL THEN 'is_active' END) AS missing_fields,
        (SELECT count(*) FROM table_ingestion_config g
            WHERE g.source_system = c.source AND g.source_table = c.table_name) AS given
    FROM cdc_config c
), added AS (
    SELECT DISTINCT * FROM proposed WHERE missing_fields = '' AND given = 0
)
SELECT source_system, source_table, is_active, missing_fields,
    CASE WHEN missing_fields <> '' THEN 'REFUSED' WHEN given > 0 THEN 'KNOWN' ELSE 'ADDED' END AS outcome,
    given + (SELECT count(*) FROM added a
        WHERE a.source_system = p.source_system AND a.source_table = p.source_table) AS stored_rows
FROM proposed p
