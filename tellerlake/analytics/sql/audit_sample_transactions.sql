WITH classed AS (
    SELECT transaction_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month_start,
        channel, amount, if(amount > 100000, 'HIGH_VALUE', 'SAMPLED') AS reason
    FROM fact_transactions
), drawn AS (
    SELECT *, count(*) OVER stratum AS n,
        row_number() OVER (stratum ORDER BY sha256(transaction_id)) AS draw
    FROM classed
    WINDOW stratum AS (PARTITION BY reason, month_start, channel)
)
SELECT * EXCLUDE (n, draw), if(reason = 'SAMPLED', n / ((n + 99) // 100), 1) AS weight
FROM drawn
WHERE reason = 'HIGH_VALUE' OR draw <= (n + 99) // 100
