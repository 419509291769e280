SELECT msg_partition, msg_offset, verdict, product_id, product_name, category, price, cost
FROM product_verdicts
