-- Each message once, with its fields and, unless it is valid, the reason why not.
WITH fields AS (
    SELECT *, body ->> 'event_id' AS event_id, body ->> 'transaction_id' AS transaction_id,
        TRY_CAST(body ->> 'account_id' AS BIGINT) AS account_id,
        TRY_CAST(body ->> 'customer_id' AS BIGINT) AS customer_id,
        TRY_CAST(body ->> 'amount' AS DECIMAL(38, 9)) AS amount, body ->> 'currency' AS currency,
        body ->> 'transaction_type' AS transaction_type, body ->> 'channel' AS channel,
        body ->> 'merchant' AS merchant,
        CASE WHEN regexp_full_match(
            body ->> 'event_ts',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
        ) THEN TRY_CAST(body ->> 'event_ts' AS TIMESTAMPTZ) END AS event_ts,
        json_type(body, ['event_id', 'transaction_id', 'currency', 'transaction_type', 'channel',
            'merchant']) AS text_types,
        json_type(body, ['account_id', 'customer_id']) AS id_types,
        json_type(body, 'amount') AS amount_type
    FROM message_objects
)
SELECT * EXCLUDE (content, body, text_types, id_types, amount_type),
    CASE
        WHEN content IS NULL THEN 'BAD_ENCODING'
        WHEN body IS NULL THEN 'BAD_JSON'
        WHEN list_count(text_types || id_types || [amount_type, json_type(body, 'event_ts')]) < 10
            THEN 'MISSING_FIELD'
        WHEN event_ts IS NULL THEN 'BAD_TIMESTAMP'
        WHEN NOT list_has_all(['VARCHAR', 'NULL'], text_types)
            OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], id_types)
            OR amount_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            OR (account_id IS NULL AND id_types[1] <> 'NULL')
            OR (customer_id IS NULL AND id_types[2] <> 'NULL')
            OR (amount IS NULL AND amount_type <> 'NULL')
            THEN 'BAD_TYPE'
    END AS reason
FROM fields
