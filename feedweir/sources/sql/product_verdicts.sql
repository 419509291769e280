SELECT *, coalesce(fault, IF(row_number() OVER (PARTITION BY fault, product_id ORDER BY sent) > 1,
                             'duplicate_key', 'accepted')) AS verdict
FROM (
    SELECT *, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN product_id IS NULL OR product_name IS NULL THEN 'not_null'
        WHEN length(product_id) > 50 OR length(product_name) > 255 OR length(category) > 100
            OR sent_price IS NOT NULL AND price IS NULL
            OR sent_cost IS NOT NULL AND cost IS NULL THEN 'misfit'
        WHEN price < 0 OR cost < 0 THEN 'check'
    END AS fault
    FROM product_rows
)
