WITH gone AS (
    SELECT customer_id
    FROM latest_accounts
    GROUP BY customer_id
    HAVING count(*) = count(*) FILTER (status = 'CLOSED')
), stored AS (
    SELECT 'landing_customers' AS table_name, * FROM landing_customers
    UNION ALL BY NAME
    SELECT 'bronze_customers' AS table_name, * FROM latest_customers
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, * FROM dim_customer
    UNION ALL BY NAME
    SELECT 'customer_360' AS table_name, customer_id, kyc_status, first_name || ' ' || last_name AS full_name
    FROM dim_customer
    WHERE is_current
)
SELECT table_name, customer_id, kyc_status, first_name, last_name, full_name, date_of_birth, email, phone
FROM stored ANTI JOIN gone USING (customer_id)
UNION ALL BY NAME
SELECT table_name, customer_id, kyc_status FROM stored SEMI JOIN gone USING (customer_id)
