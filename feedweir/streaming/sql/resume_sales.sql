SELECT msg_partition, msg_offset, id_in['sales'] AS id, sale_id, product_id, customer_id, quantity,
       sale_date, sent_price AS price, msg_ts < '2023-01-01' AS from_first_run
FROM sale_rows NATURAL JOIN row_ids
