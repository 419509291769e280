WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT customer_id, sale_date, product_id FROM counted_sales
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, sale_date)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (customer_id, sale_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING baskets_both >= 3
