WITH people AS (
    SELECT customer_id, date_of_birth, translate(
        nullif(trim(first_name, ' '), '') || ' ' || nullif(trim(last_name, ' '), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS name
    FROM latest_customers
    WHERE date_of_birth <> DATE '1900-01-01'
), pairs AS (
    SELECT one.customer_id, other.customer_id AS other_customer_id, date_of_birth,
        one.name, other.name AS other_name,
        array_to_string(list_distinct(regexp_extract_all(one.name || other.name, '(?s).')), '')
            AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(CAST(code AS INTEGER))), '')
            AS one_byte
    FROM people one
    JOIN people other USING (date_of_birth)
    WHERE one.customer_id < other.customer_id
)
-- DuckDB counts edits in bytes, so every character of a pair first gets a code of one byte.
SELECT customer_id, other_customer_id, date_of_birth, CAST(levenshtein(
    translate(name, alphabet, one_byte), translate(other_name, alphabet, one_byte)
) AS INTEGER) AS name_distance
FROM pairs
WHERE name_distance <= 2
