WITH weeks AS (
    SELECT customer_id, CAST(date_trunc('week', transaction_ts) AS DATE) AS monday
    FROM fact_transactions
    WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks
    GROUP BY customer_id
)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM weeks
JOIN cohorts USING (customer_id)
GROUP BY cohort_week, monday, cohort_size
