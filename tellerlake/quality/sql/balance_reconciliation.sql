WITH periods AS (
    SELECT account_id, lag(updated_at) OVER history AS from_ts, updated_at AS to_ts,
        money - lag(money) OVER history AS balance_change
    FROM account_versions
    WHERE money IS NOT NULL
    WINDOW history AS (PARTITION BY account_id ORDER BY updated_at)
), explained AS (
    SELECT p.*, coalesce(
        sum(CASE transaction_type WHEN 'CREDIT' THEN money WHEN 'DEBIT' THEN -money END), 0
    ) AS posted_net
    FROM periods p
    LEFT JOIN latest_transactions t ON t.account_id = p.account_id AND status = 'SUCCESS'
        AND transaction_ts > from_ts AND transaction_ts <= to_ts
    GROUP BY ALL
)
SELECT *, balance_change - posted_net AS unexplained
FROM explained
WHERE balance_change <> posted_net
