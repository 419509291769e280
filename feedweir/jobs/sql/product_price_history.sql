WITH marked AS (
    SELECT *, [price, cost] IS DISTINCT FROM lag([price, cost]) OVER own AS starts,
           row_number() OVER own AS position, count(*) OVER (PARTITION BY product_id) AS total
    FROM product_rows
    WHERE product_id IS NOT NULL
    WINDOW own AS (PARTITION BY product_id ORDER BY sent)
)
SELECT product_id, (row_number() OVER own)::INT AS version_no, price, cost, msg_ts AS valid_from,
       lead(msg_ts) OVER own AS valid_to,
       coalesce(lead(position) OVER own, total + 1) - position AS messages
FROM marked
WHERE starts
WINDOW own AS (PARTITION BY product_id ORDER BY sent)
