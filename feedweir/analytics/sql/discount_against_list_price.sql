WITH priced AS (
    SELECT *, (SELECT last(p.price ORDER BY p.sent) FROM product_rows p
               WHERE p.product_id = s.product_id AND p.price >= 0 AND p.msg_ts::DATE <= s.sale_date)
                  AS list_price
    FROM counted_sales s
    WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS sale_count, count(*) - count(list_price) AS unpriced_sales,
       count(*) FILTER (price < list_price) AS discounted_sales,
       coalesce(sum(quantity::DECIMAL(20, 0) * list_price), 0) AS list_revenue,
       coalesce(sum(quantity::DECIMAL(20, 0) * (list_price - price)), 0) AS discount
FROM priced
GROUP BY ALL
