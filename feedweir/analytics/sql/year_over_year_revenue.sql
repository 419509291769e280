SELECT product_id,
       sum(IF(year(sale_date) = 2022, quantity, 0))::BIGINT AS units_2022,
       sum(IF(year(sale_date) = 2023, quantity, 0))::BIGINT AS units_2023,
       sum(IF(year(sale_date) = 2022, amount, 0)) AS revenue_2022,
       sum(IF(year(sale_date) = 2023, amount, 0)) AS revenue_2023,
       (revenue_2023 - revenue_2022) / nullif(revenue_2022, 0) AS growth
FROM counted_sales
WHERE product_id IS NOT NULL AND year(sale_date) IN (2022, 2023)
GROUP BY product_id
