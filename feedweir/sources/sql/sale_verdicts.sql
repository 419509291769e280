SELECT *, coalesce(fault, IF(row_number() OVER (PARTITION BY fault, sale_id ORDER BY sent) > 1,
                             'duplicate_key', 'accepted')) AS verdict
FROM (
    SELECT *, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR sale_date IS NULL
            THEN 'not_null'
        WHEN length(sale_id) > 50 OR length(product_id) > 50 OR length(customer_id) > 255
            OR sent_price IS NOT NULL AND price IS NULL THEN 'misfit'
        WHEN quantity <= 0 OR price < 0 THEN 'check'
        WHEN product_id NOT IN (SELECT product_id FROM product_verdicts WHERE verdict = 'accepted')
            THEN 'no_product'
        WHEN customer_id NOT IN (SELECT customer_id FROM customer_verdicts
                                 WHERE verdict = 'accepted')
            THEN 'no_customer'
    END AS fault
    FROM sale_rows
)
