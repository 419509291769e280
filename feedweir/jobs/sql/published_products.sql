-- The messages of publish_products without their payload, whose spelling is free.
SELECT file_name, 'product-topic' AS topic, text_in['product_id'] AS msg_key,
       text_in['product_id'] AS product_id, text_in['product_name'] AS product_name,
       text_in['category'] AS category, number_in['price'] AS price, number_in['cost'] AS cost
FROM file_rows
WHERE feed = 'products'
