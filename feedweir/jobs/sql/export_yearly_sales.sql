-- CSV does not tell empty text from null.
SELECT IF(exported, nullif(sale_id, ''), sale_id) AS sale_id,
       IF(exported, nullif(product_id, ''), product_id) AS product_id,
       IF(exported, nullif(customer_id, ''), customer_id) AS customer_id,
       quantity, sale_date, sent_price AS price, exported
FROM (
    SELECT *, NOT regexp_matches(concat(sale_id, product_id, customer_id), '[\r\n]') AS exported
    FROM sale_rows
)
