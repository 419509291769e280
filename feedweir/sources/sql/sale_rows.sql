SELECT feed, msg_ts, msg_partition, msg_offset, sent, key_text, document IS NULL AS unreadable,
       any_value(as_text) FILTER (field = 'sale_id') AS sale_id,
       any_value(as_text) FILTER (field = 'product_id') AS product_id,
       any_value(as_text) FILTER (field = 'customer_id') AS customer_id,
       any_value(as_int) FILTER (field = 'quantity') AS quantity,
       any_value(as_date) FILTER (field = 'sale_date') AS sale_date,
       any_value(as_money) FILTER (field = 'price') AS price,
       any_value(as_number) FILTER (field = 'price') AS sent_price
FROM all_messages NATURAL LEFT JOIN payload_fields
WHERE feed = 'sales'
GROUP BY ALL
