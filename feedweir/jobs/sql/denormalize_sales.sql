SELECT msg_partition, msg_offset, sale_id, product_id, customer_id, quantity, sale_date, price,
       product_name, category, list_price, cost, customer_name, age, gender, city, country
FROM sale_rows
LEFT JOIN first_products USING (product_id)
LEFT JOIN first_customers USING (customer_id)
