-- The rows of predict_repeat_purchase without the probability.
SELECT customer_id,
       (DATE '2023-10-01' - max(sale_date) FILTER (sale_date < '2023-10-01'))::INT AS recency_days,
       count(DISTINCT sale_date) FILTER (sale_date < '2023-10-01') AS shopping_days,
       bool_or(sale_date BETWEEN '2023-10-01' AND '2023-12-31') AS bought_again
FROM counted_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING shopping_days > 0
