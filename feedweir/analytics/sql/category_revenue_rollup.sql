SELECT CASE grouping(sale_month, category) WHEN 0 THEN 'category' WHEN 1 THEN 'month'
           ELSE 'total' END AS grain,
       sale_month, category, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(amount) AS revenue,
       sum(quantity::DECIMAL(20, 0) * (price - cost)) FILTER (cost >= 0) AS margin
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM counted_sales)
LEFT JOIN first_products USING (product_id)
GROUP BY ROLLUP (sale_month, category)
HAVING sale_count > 0
