SELECT msg_partition, msg_offset, sale_id, product_id, category, quantity, price, cost,
       (quantity::DECIMAL(20, 0) * (cost - price))::DECIMAL(38, 2) AS loss
FROM sale_rows JOIN first_products USING (product_id)
WHERE quantity > 0 AND price >= 0 AND price < cost
