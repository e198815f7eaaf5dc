WITH offered AS (
    SELECT coalesce(sum(copies), 0) AS all_rows, count(*) AS ids, count(*) FILTER (copies > 1) AS repeated,
        count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fact_transactions)) AS known
    FROM (
        SELECT transaction_id, count(*) AS copies
        FROM bronze_streaming_transactions
        WHERE transaction_id IS NOT NULL
        GROUP BY transaction_id
    )
), untouched AS (
    SELECT count(*) AS size, sum(amount) AS total FROM fact_transactions
), merged AS (
    SELECT count(*) AS size, sum(amount) AS total
    FROM (
        SELECT amount FROM newest_events
        UNION ALL
        SELECT amount FROM fact_transactions ANTI JOIN newest_events USING (transaction_id)
    )
)
SELECT 1 AS attempt, CAST(all_rows AS BIGINT) AS source_rows, repeated AS repeated_keys, 'REFUSED' AS outcome,
    0 AS rows_inserted, 0 AS rows_updated, size AS rows_after, total AS amount_after
FROM offered, untouched WHERE repeated > 0
UNION ALL
SELECT if(repeated > 0, 2, 1), ids, 0, 'MERGED', ids - known, known, size, total FROM offered, merged
UNION ALL
SELECT 2, ids, 0, 'MERGED', 0, ids, size, total FROM offered, merged WHERE repeated = 0
