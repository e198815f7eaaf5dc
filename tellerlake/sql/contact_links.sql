-- Pairs of customers who ever shared an e-mail address or phone number that is no placeholder.
WITH held AS (
    SELECT customer_id, 'email' AS kind,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM landing_customers
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM landing_customers
), usable AS (
    SELECT * FROM held WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
)
SELECT DISTINCT one.customer_id, other.customer_id AS other_id
FROM usable one
JOIN usable other USING (kind, contact)
WHERE one.customer_id <> other.customer_id
