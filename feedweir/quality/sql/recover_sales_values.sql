WITH loose AS (
    SELECT feed, msg_partition, msg_offset,
           any_value(try_cast(as_numeral AS INT))
               FILTER (field = 'quantity' AND as_int IS NULL AND as_numeral = floor(as_numeral))
               AS loose_quantity,
           any_value(as_numeral) FILTER (field = 'price' AND kind = 'string') AS loose_price,
           any_value(try_strptime(as_text, '%m/%d/%Y')::DATE)
               FILTER (field = 'sale_date' AND regexp_full_match(as_text, '\d\d?/\d\d?/\d{4}'))
               AS loose_date
    FROM payload_fields
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, sale_id, coalesce(quantity, loose_quantity) AS quantity,
       coalesce(sent_price, loose_price) AS price, coalesce(sale_date, loose_date) AS sale_date,
       loose_quantity IS NOT NULL AS quantity_recovered, loose_price IS NOT NULL AS price_recovered,
       loose_date IS NOT NULL AS sale_date_recovered
FROM sale_rows NATURAL JOIN loose
WHERE quantity_recovered OR price_recovered OR sale_date_recovered
