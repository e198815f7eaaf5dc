SELECT account_id, CAST(date_trunc('month', balance_date) AS DATE) AS month_start,
    count(*) AS days_counted, avg(balance) AS average_balance, min(balance) AS min_balance,
    count(*) FILTER (balance < 0) AS days_negative
FROM end_of_day_balances
WHERE balance IS NOT NULL
GROUP BY ALL
