-- The value of each unique column in each retail message, and the message's fields as one text.
SELECT * FROM (
    SELECT feed AS table_name, unnest(['customer_id', 'email']) AS column_name,
           unnest([customer_id, email]) AS value,
           json_array(customer_id, customer_name, age, gender, email, city, country) AS fields
    FROM customer_rows
    UNION ALL
    SELECT feed, 'product_id', product_id, json_array(product_name, category, price, cost)
    FROM product_rows
    UNION ALL
    SELECT feed, 'sale_id', sale_id, json_array(product_id, customer_id, quantity, sale_date, price)
    FROM sale_rows
)
WHERE value IS NOT NULL
