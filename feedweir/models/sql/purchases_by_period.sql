-- What recommend_products learns from, and what it should have foreseen.
SELECT DISTINCT customer_id, product_id, sale_date >= '2023-07-01' AS is_later
FROM counted_sales
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
