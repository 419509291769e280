SELECT feed, msg_ts, msg_partition, msg_offset, sent, key_text, document IS NULL AS unreadable,
       any_value(as_text) FILTER (field = 'product_id') AS product_id,
       any_value(as_text) FILTER (field = 'product_name') AS product_name,
       any_value(as_text) FILTER (field = 'category') AS category,
       any_value(as_money) FILTER (field = 'price') AS price,
       any_value(as_money) FILTER (field = 'cost') AS cost,
       any_value(as_number) FILTER (field = 'price') AS sent_price,
       any_value(as_number) FILTER (field = 'cost') AS sent_cost
FROM all_messages NATURAL LEFT JOIN payload_fields
WHERE feed = 'products'
GROUP BY ALL
