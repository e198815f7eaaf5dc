SELECT * EXCLUDE (money), TIMESTAMPTZ '2025-07-01 10:00:00+00' AS bronze_load_ts
FROM latest_accounts
