WITH sales AS (
    SELECT product_id, customer_id, quantity, sale_date FROM sale_rows
    UNION ALL
    SELECT text_in['product_id'], text_in['customer_id'], int_in['quantity'],
           try_strptime(regexp_replace(trim(text_in['sale_date']), '^(\d+-\d+-\d+)[T ].*', '\1'),
                        ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
    FROM file_rows WHERE feed = 'sales'
), products AS (
    SELECT product_id FROM product_rows
    UNION SELECT text_in['product_id'] FROM file_rows WHERE feed = 'products'
), customers AS (
    SELECT customer_id FROM customer_rows
    UNION SELECT text_in['customer_id'] FROM file_rows WHERE feed = 'customers'
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS sale_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(products.product_id) AS with_product, count(customers.customer_id) AS with_customer
FROM sales LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
GROUP BY ALL
