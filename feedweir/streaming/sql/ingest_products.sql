SELECT msg_partition, msg_offset, product_id, product_name, category, price, cost FROM product_rows
