WITH RECURSIVE reach (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM landing_customers
    UNION
    SELECT r.customer_id, l.other_id FROM reach r JOIN contact_links l ON l.customer_id = reached_id
)
SELECT customer_id, min(reached_id) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
