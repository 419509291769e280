-- The rows of customer_segments without the segment.
SELECT customer_id, ((SELECT max(sale_date) FROM counted_sales) - max(sale_date))::INT
           AS recency_days,
       count(DISTINCT sale_date) AS shopping_days, sum(amount) AS revenue
FROM counted_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
