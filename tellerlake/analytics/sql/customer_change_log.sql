WITH cells AS (
    SELECT *
    FROM (SELECT * REPLACE (CAST(date_of_birth AS VARCHAR) AS date_of_birth) FROM customer_versions)
        UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (first_name, last_name, date_of_birth, email, phone, kyc_status)
        )
)
SELECT customer_id, updated_at AS changed_at, column_name, lag(cell) OVER history AS old_value,
    cell AS new_value
FROM cells
WINDOW history AS (PARTITION BY customer_id, column_name ORDER BY updated_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
