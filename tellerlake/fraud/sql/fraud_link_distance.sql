WITH RECURSIVE reach (customer_id, hops, nearest_flagged_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM fact_transactions SEMI JOIN landing_customers USING (customer_id)
    WHERE amount > 100000
    UNION ALL
    SELECT other_id, hops + 1, min(nearest_flagged_id)
    FROM reach
    JOIN contact_links USING (customer_id)
    WHERE other_id NOT IN (SELECT customer_id FROM recurring.reach)
    GROUP BY other_id, hops
)
SELECT * FROM reach
