WITH repairable AS (
    SELECT j.* REPLACE (if(json_exists(body, 'currency'), currency, 'INR') AS currency)
    FROM judged_messages j
    JOIN message_objects USING (message_id)
    WHERE reason = 'MISSING_FIELD' AND event_id IS NOT NULL AND event_ts IS NOT NULL
        AND json_type(body, 'event_id') = 'VARCHAR'
        AND json_type(body, 'transaction_id') IN ('VARCHAR', 'NULL')
        AND json_type(body, 'transaction_type') IN ('VARCHAR', 'NULL')
        AND json_type(body, 'channel') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(body, 'currency'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(body, 'merchant'), 'NULL') IN ('VARCHAR', 'NULL')
        AND json_type(body, 'account_id') SIMILAR TO if(account_id IS NULL, 'NULL', 'U?BIGINT')
        AND json_type(body, 'customer_id') SIMILAR TO if(customer_id IS NULL, 'NULL', 'U?BIGINT')
        AND json_type(body, 'amount') SIMILAR TO if(amount IS NULL, 'NULL', 'U?BIGINT|DOUBLE')
)
SELECT * EXCLUDE (message_id, publish_ts, payload, reason), message_id
FROM repairable
ANTI JOIN (SELECT event_id FROM judged_messages WHERE reason IS NULL) USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_ts, message_id) = 1
