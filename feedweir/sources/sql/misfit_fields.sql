-- Every value that does not fit its declared column.
SELECT * FROM (
    SELECT feed, msg_partition, msg_offset, string_split(field, '.')[-1] AS column_name, as_text,
           CASE
               WHEN length(as_text) > CASE
                   WHEN feed || '.' || field IN ('customers.gender', 'weather.request.language',
                       'weather.request.unit', 'weather.current.wind_dir') THEN 10
                   WHEN feed || '.' || field IN ('products.product_id', 'sales.sale_id',
                       'sales.product_id', 'weather.request.type',
                       'weather.current.astro.moon_phase') THEN 50
                   WHEN feed || '.' || field = 'products.category' THEN 100
                   WHEN feed || '.' || field IN ('customers.customer_id', 'customers.customer_name',
                       'customers.email', 'customers.city', 'customers.country',
                       'products.product_name', 'sales.customer_id', 'weather.location.name',
                       'weather.location.country') THEN 255
               END THEN 'too_long'
               WHEN field IN ('location.lat', 'location.lon') THEN CASE
                   WHEN as_text IS NOT NULL AND as_numeral IS NULL THEN 'not_a_number'
                   WHEN abs(as_numeral) >= 9999.9999995 THEN 'overflow'
               END
               WHEN feed || '.' || field IN ('products.price', 'products.cost', 'sales.price')
                       AND abs(as_number) >= 99999999.995
                   OR regexp_full_match(field, 'current.air_quality.(co|no2|o3|so2|pm2_5|pm10)')
                       AND abs(as_numeral) >= 99999999.995
                   OR field = 'current.astro.moon_illumination' AND abs(as_int::BIGINT) >= 1000
                   THEN 'overflow'
           END AS problem
    FROM payload_fields
)
WHERE problem IS NOT NULL
