-- Each account's state at the end of every day of the second quarter of 2025.
SELECT account_id, CAST(day AS DATE) AS balance_date, customer_id, status, money AS balance
FROM account_versions
JOIN generate_series(DATE '2025-04-01', DATE '2025-06-30', INTERVAL 1 DAY) AS days (day)
    ON CAST(updated_at AS DATE) <= day
QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY updated_at DESC) = 1
