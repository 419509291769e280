WITH parents AS (
    SELECT *, EXISTS (SELECT * FROM delete_requests
                      WHERE target_table = feed AND target_key = row_id) AS deleted
    FROM (
        SELECT feed, msg_partition, msg_offset, customer_id AS row_id FROM customer_rows
        UNION ALL SELECT feed, msg_partition, msg_offset, product_id FROM product_rows
    )
)
SELECT feed AS table_name, msg_partition, msg_offset, row_id, IF(deleted, 'deleted', 'kept') AS fate
FROM parents
UNION ALL
SELECT feed, msg_partition, msg_offset, sale_id,
       IF(customer_id IN (SELECT row_id FROM parents WHERE deleted AND feed = 'customers')
          OR product_id IN (SELECT row_id FROM parents WHERE deleted AND feed = 'products'),
          'cascaded', 'kept')
FROM sale_rows
