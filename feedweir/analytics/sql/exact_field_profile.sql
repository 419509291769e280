-- What approx_field_profile estimates, for tables that have rows.
SELECT feed AS table_name, cell.key AS column_name, count(*) AS row_count,
       count(*) FILTER (cell.type = 'NULL') AS null_count,
       count(DISTINCT cell.value) FILTER (cell.type <> 'NULL') AS distinct_values
FROM (
    SELECT feed, to_json(struct_pack(customer_id, customer_name, age, gender, email, city, country))
                     AS fields
    FROM customer_rows
    UNION ALL
    SELECT feed, to_json(struct_pack(product_id, product_name, category, price, cost))
    FROM product_rows
    UNION ALL
    SELECT feed, to_json(struct_pack(sale_id, product_id, customer_id, quantity, sale_date, price))
    FROM sale_rows
), json_each(fields) AS cell
GROUP BY ALL
