SELECT msg_partition, msg_offset, verdict, customer_id, customer_name, age, gender, email, city,
       country
FROM customer_verdicts
