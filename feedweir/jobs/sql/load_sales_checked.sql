SELECT msg_partition, msg_offset, verdict, sale_id, product_id, customer_id, quantity, sale_date,
       price
FROM sale_verdicts
