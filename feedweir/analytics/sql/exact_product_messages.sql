-- The counts of which approx_heavy_products estimates the largest.
SELECT product_id, count(*) AS messages FROM sale_rows WHERE product_id IS NOT NULL GROUP BY ALL
