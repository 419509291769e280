SELECT feed AS table_name, column_name, msg_partition, msg_offset
FROM (
    SELECT feed, msg_partition, msg_offset, unnest(['customer_id', 'customer_name']) AS column_name,
           unnest([customer_id, customer_name]) AS value
    FROM customer_rows
    UNION ALL
    SELECT feed, msg_partition, msg_offset, unnest(['product_id', 'product_name']),
           unnest([product_id, product_name])
    FROM product_rows
    UNION ALL
    SELECT feed, msg_partition, msg_offset,
           unnest(['sale_id', 'product_id', 'customer_id', 'sale_date']),
           unnest([sale_id, product_id, customer_id, sale_date::TEXT])
    FROM sale_rows
)
WHERE value IS NULL
