WITH missing (child_table, child_column, missing_id) AS (
    SELECT 'landing_accounts', 'customer_id', customer_id
    FROM landing_accounts ANTI JOIN landing_customers USING (customer_id)
    UNION ALL
    SELECT 'landing_transactions', 'account_id', account_id
    FROM landing_transactions ANTI JOIN landing_accounts USING (account_id)
    UNION ALL
    SELECT 'bronze_streaming_transactions', 'account_id', account_id
    FROM bronze_streaming_transactions ANTI JOIN landing_accounts USING (account_id)
    UNION ALL
    SELECT 'fact_transactions', 'account_id', account_id
    FROM fact_transactions ANTI JOIN dim_account USING (account_id)
    UNION ALL
    SELECT 'fact_transactions', 'customer_id', customer_id
    FROM fact_transactions ANTI JOIN dim_customer USING (customer_id)
)
SELECT *, count(*) AS child_rows
FROM missing
WHERE missing_id IS NOT NULL
GROUP BY ALL
