SELECT DISTINCT ON (product_id) product_id, product_name, category, price AS list_price, cost
FROM product_rows WHERE product_id IS NOT NULL ORDER BY sent
