WITH sold AS (
    SELECT category, sale_date AS sold_on, sum(amount) AS amount
    FROM counted_sales LEFT JOIN first_products USING (product_id)
    GROUP BY ALL
), days AS (
    SELECT category, unnest((SELECT generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY)
                             FROM sold))::DATE AS sale_date
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT days.category, sale_date,
       sum(IF(sold_on = sale_date, amount, 0)) AS revenue,
       sum(IF(sold_on > sale_date - 7, amount, 0)) AS revenue_7d,
       sum(IF(year(sold_on) = year(sale_date), amount, 0)) AS revenue_ytd
FROM days LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM days.category
    AND sold_on <= sale_date
GROUP BY ALL
