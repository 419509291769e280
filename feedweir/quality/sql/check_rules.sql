SELECT feed AS table_name, field AS column_name, msg_partition, msg_offset,
       IF(field IN ('price', 'cost'), as_money::TEXT, as_text) AS bad_value
FROM payload_fields
WHERE CASE feed || '.' || field
    WHEN 'customers.age' THEN as_int < 0
    WHEN 'customers.gender' THEN as_text NOT IN ('Male', 'Female', 'Other')
    WHEN 'products.price' THEN as_money < 0
    WHEN 'products.cost' THEN as_money < 0
    WHEN 'sales.quantity' THEN as_int <= 0
    WHEN 'sales.price' THEN as_money < 0
END
