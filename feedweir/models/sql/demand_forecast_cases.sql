-- The rows of forecast_category_demand without the prediction.
WITH sold AS (
    SELECT category, sale_date - DATE '2023-12-04' AS day, sum(quantity) AS quantity
    FROM counted_sales JOIN first_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT category, DATE '2023-12-04' + day::INT AS sale_date, coalesce(quantity, 0)::BIGINT AS units,
       baseline
FROM (
    SELECT category, unnest(range(28)) AS day,
           sum(IF(sold.day >= -28, quantity, 0)) / 28 AS baseline
    FROM sold WHERE sold.day < 0 GROUP BY category
)
LEFT JOIN sold USING (category, day)
