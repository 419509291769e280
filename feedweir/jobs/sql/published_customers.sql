-- The messages of publish_customers without their payload, whose spelling is free.
SELECT file_name, 'customer-topic' AS topic, text_in['customer_id'] AS msg_key,
       text_in['customer_id'] AS customer_id, text_in['customer_name'] AS customer_name,
       int_in['age'] AS age, text_in['gender'] AS gender, text_in['email'] AS email,
       text_in['city'] AS city, text_in['country'] AS country
FROM file_rows
WHERE feed = 'customers'
