SELECT * FROM (
    SELECT msg_partition, msg_offset, 'product_id' AS column_name, sale_id, product_id AS missing_id
    FROM sale_rows ANTI JOIN first_products USING (product_id)
    UNION ALL
    SELECT msg_partition, msg_offset, 'customer_id', sale_id, customer_id
    FROM sale_rows ANTI JOIN first_customers USING (customer_id)
)
WHERE missing_id IS NOT NULL
