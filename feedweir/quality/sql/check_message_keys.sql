SELECT feed, msg_partition, msg_offset, key_text AS msg_key, as_text AS payload_id,
       CASE WHEN key_text IS NULL THEN 'null_key'
            WHEN key_text = '' THEN 'empty_key'
            ELSE 'wrong_key' END AS problem
FROM all_messages NATURAL JOIN payload_fields
WHERE feed || '.' || field IN ('customers.customer_id', 'products.product_id', 'sales.sale_id')
  AND as_text IS NOT NULL AND key_text IS DISTINCT FROM as_text
