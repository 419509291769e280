SELECT msg_partition, msg_offset, customer_id, customer_name, age, gender, email, city, country
FROM customer_rows
