WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(email, ' ')), '') AS address
    FROM customer_rows
    WHERE customer_id IS NOT NULL
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached JOIN holdings near ON near.customer_id = other JOIN holdings far USING (address)
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY ALL
