SELECT 'first_sale_messages' AS table_name, count(DISTINCT sale_id) AS stored_rows FROM sale_rows
UNION ALL SELECT 'first_product_messages', count(*) FROM first_products
UNION ALL SELECT 'first_customer_messages', count(*) FROM first_customers
UNION ALL SELECT 'first_weather_messages', count(*) FROM first_observations
