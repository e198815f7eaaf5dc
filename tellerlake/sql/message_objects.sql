-- Each message once, with its payload in body if that is a JSON object without a repeated key.
WITH decoded AS (
    SELECT DISTINCT *, try(decode(payload)) AS content FROM transaction_messages
), parsed AS (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which JSON forbids.
    SELECT *, CASE WHEN json_valid(content) AND NOT regexp_matches(
        regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
    ) THEN content END AS body
    FROM decoded
)
SELECT * REPLACE (
    CASE WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = list_unique(json_keys(body))
        THEN body END AS body
)
FROM parsed
