WITH timed AS (
    SELECT *,
           (SELECT min(p.msg_ts) FROM product_rows p WHERE p.product_id = s.product_id)
               AS product_at,
           (SELECT min(c.msg_ts) FROM customer_rows c WHERE c.customer_id = s.customer_id)
               AS customer_at
    FROM sale_rows s
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT msg_partition, msg_offset, sale_id, product_id, customer_id,
       CASE WHEN product_at IS NULL OR customer_at IS NULL THEN 'pending'
            WHEN greatest(product_at, customer_at) <= msg_ts THEN 'immediate'
            ELSE 'waited' END AS status,
       IF(status = 'pending', NULL, greatest(msg_ts, product_at, customer_at)) AS released_at
FROM timed
