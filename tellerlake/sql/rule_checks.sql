-- Every understood active rule against every latest row of its table.
WITH rules AS (
    SELECT DISTINCT source_table, column_name, rule_type, rule_value, severity
    FROM data_quality_rules
    WHERE is_active AND (rule_type IN ('NOT_NULL', 'UNIQUE') OR (
        rule_type = 'RANGE' AND column_name IN ('amount', 'balance')
        AND split_part(rule_value, ' ', 1) = column_name
        AND regexp_full_match(rule_value, '[a-z]+ [<>]=? -?[0-9]{1,13}([.][0-9]{1,2})?')
    ))
), cells AS (
    SELECT *, count(cell) OVER (PARTITION BY source_table, column_name, cell) AS copies,
        CASE WHEN regexp_full_match(cell, '-?[0-9]{1,13}([.][0-9]{1,2})?')
            THEN CAST(cell AS DECIMAL(15, 2)) END AS money
    FROM latest_cells
)
SELECT rules.*, id, TRY_CAST(split_part(rule_value, ' ', 3) AS DECIMAL(15, 2)) AS bound,
    CASE rule_type
        WHEN 'NOT_NULL' THEN cell IS NULL
        WHEN 'UNIQUE' THEN copies > 1
        ELSE CASE split_part(rule_value, ' ', 2)
            WHEN '>' THEN money > bound WHEN '>=' THEN money >= bound
            WHEN '<' THEN money < bound ELSE money <= bound
        END IS NOT TRUE
    END AS broken
FROM rules
JOIN cells USING (source_table, column_name)
