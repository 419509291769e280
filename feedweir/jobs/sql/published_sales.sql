-- The messages of publish_sales without their payload, whose spelling is free.
SELECT file_name, 'sales-topic' AS topic, text_in['sale_id'] AS msg_key,
       text_in['sale_id'] AS sale_id, text_in['product_id'] AS product_id,
       text_in['customer_id'] AS customer_id, int_in['quantity'] AS quantity,
       text_in['sale_date'] AS sale_date, number_in['price'] AS price, text_in['channel'] AS channel
FROM file_rows
WHERE feed = 'sales'
