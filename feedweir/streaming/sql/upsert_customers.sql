SELECT DISTINCT ON (customer_id) customer_id, customer_name, age, gender, email, city, country,
       msg_partition, msg_offset, count(*) OVER own AS messages,
       min(msg_ts) OVER own AS first_seen, max(msg_ts) OVER own AS last_seen
FROM customer_rows
WHERE customer_id IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
ORDER BY sent DESC
