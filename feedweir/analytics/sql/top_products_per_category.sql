WITH sold AS (
    SELECT year(sale_date)::INT AS sale_year, category, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(amount) AS revenue
    FROM counted_sales JOIN first_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT sale_year, category,
       (row_number() OVER (rivals ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, product_name, units, revenue,
       revenue / nullif(sum(revenue) OVER rivals, 0) AS revenue_share
FROM sold
WINDOW rivals AS (PARTITION BY sale_year, category)
QUALIFY rank_no <= 10
