WITH entries AS (
    SELECT *, CAST(date_trunc('month', transaction_ts) AS DATE) AS month_start FROM posted_rows
), months AS (
    SELECT account_id, CAST(
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE
    ) AS month_start
    FROM entries
    GROUP BY account_id
)
SELECT m.account_id, m.month_start, count(*) FILTER (e.month_start = m.month_start) AS entries,
    coalesce(sum(signed_amount) FILTER (e.month_start < m.month_start), 0) AS opening_net,
    coalesce(sum(amount) FILTER (e.month_start = m.month_start AND transaction_type = 'CREDIT'), 0)
        AS credits,
    coalesce(sum(amount) FILTER (e.month_start = m.month_start AND transaction_type = 'DEBIT'), 0)
        AS debits,
    sum(signed_amount) AS closing_net
FROM months m
JOIN entries e ON e.account_id = m.account_id AND e.month_start <= m.month_start
GROUP BY ALL
