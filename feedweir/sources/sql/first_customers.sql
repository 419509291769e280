SELECT DISTINCT ON (customer_id) customer_id, customer_name, age, gender, city, country
FROM customer_rows WHERE customer_id IS NOT NULL ORDER BY sent
