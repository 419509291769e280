WITH habits AS (
    SELECT customer_id, country, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
           ((SELECT max(sale_date) FROM counted_sales) - max(sale_date))::INT AS recency_days,
           count(DISTINCT sale_date) AS shopping_days, coalesce(sum(amount), 0) AS revenue
    FROM first_customers LEFT JOIN counted_sales USING (customer_id)
    GROUP BY customer_id, country
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0)
           AS cumulative_share
FROM habits
