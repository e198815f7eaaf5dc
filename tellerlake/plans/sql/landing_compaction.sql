SELECT * EXCLUDE (ingestion_date), min(ingestion_date) AS ingestion_date, count(*) AS copies
FROM landing_transactions
GROUP BY ALL
