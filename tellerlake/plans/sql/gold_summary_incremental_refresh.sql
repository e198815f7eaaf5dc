WITH corrections AS (
    SELECT f.transaction_id, t.transaction_ts, t.channel, t.money AS amount,
        f.transaction_ts AS old_ts
    FROM latest_transactions t
    JOIN fact_transactions f ON f.transaction_id = CAST(t.transaction_id AS VARCHAR)
), touched AS (
    SELECT DISTINCT CAST(unnest([transaction_ts, old_ts]) AS DATE) AS day, true AS is_touched
    FROM corrections
), corrected AS (
    SELECT transaction_ts, channel, amount FROM corrections
    UNION ALL
    SELECT transaction_ts, channel, amount
    FROM fact_transactions ANTI JOIN corrections USING (transaction_id)
)
SELECT CAST(transaction_ts AS DATE) AS transaction_date, channel, count(*) AS total_transactions,
    sum(amount) AS total_amount, coalesce(is_touched, false) AS refreshed
FROM corrected
LEFT JOIN touched ON day IS NOT DISTINCT FROM CAST(transaction_ts AS DATE)
GROUP BY ALL
