SELECT msg_partition, msg_offset, id_in['sales'] AS id, sale_id, product_id, customer_id, quantity,
       sale_date, sent_price AS price
FROM sale_rows NATURAL JOIN row_ids
