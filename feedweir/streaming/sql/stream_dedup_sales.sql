SELECT DISTINCT sale_id, product_id, customer_id, quantity, sale_date, price
FROM sale_rows
WHERE sale_id IS NOT NULL
