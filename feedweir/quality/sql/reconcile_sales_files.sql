WITH in_files AS (
    SELECT DISTINCT ON (sale_id) text_in['sale_id'] AS sale_id,
           [text_in['product_id'], text_in['customer_id'], int_in['quantity']::TEXT,
            try_strptime(regexp_replace(trim(text_in['sale_date']), '^(\d+-\d+-\d+)[T ].*', '\1'),
                         ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE::TEXT,
            try_cast(number_in['price']::TEXT AS DECIMAL(10, 2))::TEXT] AS in_file
    FROM file_rows
    WHERE feed = 'sales' AND sale_id IS NOT NULL
    ORDER BY file_name, line_no
), on_topics AS (
    SELECT DISTINCT ON (sale_id) sale_id,
           [product_id, customer_id, quantity::TEXT, sale_date::TEXT, price::TEXT] AS on_topic
    FROM sale_rows
    WHERE sale_id IS NOT NULL
    ORDER BY sent
)
SELECT sale_id,
       CASE WHEN on_topic IS NULL THEN 'only_file'
            WHEN in_file IS NULL THEN 'only_topic'
            WHEN in_file IS DISTINCT FROM on_topic THEN 'different'
            ELSE 'same' END AS status,
       list_filter(['product_id', 'customer_id', 'quantity', 'sale_date', 'price'],
                   lambda name, i: in_file IS NOT NULL AND on_topic IS NOT NULL
                                   AND in_file[i] IS DISTINCT FROM on_topic[i]) AS differing
FROM in_files FULL JOIN on_topics USING (sale_id)
