SELECT feed, msg_ts, msg_partition, msg_offset, sent, key_text, document IS NULL AS unreadable,
       any_value(as_text) FILTER (field = 'customer_id') AS customer_id,
       any_value(as_text) FILTER (field = 'customer_name') AS customer_name,
       any_value(as_int) FILTER (field = 'age') AS age,
       any_value(as_text) FILTER (field = 'gender') AS gender,
       any_value(as_text) FILTER (field = 'email') AS email,
       any_value(as_text) FILTER (field = 'city') AS city,
       any_value(as_text) FILTER (field = 'country') AS country
FROM all_messages NATURAL LEFT JOIN payload_fields
WHERE feed = 'customers'
GROUP BY ALL
