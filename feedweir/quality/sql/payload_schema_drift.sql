SELECT feed, field AS field_path, kind AS json_kind, count(*) AS messages,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       regexp_full_match(field, CASE feed
           WHEN 'customers' THEN 'customer_id|customer_name|age|gender|email|city|country'
           WHEN 'products' THEN 'product_id|product_name|category|price|cost'
           WHEN 'sales' THEN 'sale_id|product_id|customer_id|quantity|sale_date|price'
           ELSE 'request(\.(type|query|language|unit))?'
               || '|location(\.(name|country|region|lat|lon|timezone_id|localtime(_epoch)?'
               || '|utc_offset))?'
               || '|current(\.(observation_time|temperature|weather_(code|icons|descriptions)'
               || '|wind_(speed|degree|dir)|pressure|precip|humidity|cloudcover|feelslike|uv_index'
               || '|visibility))?'
               || '|current\.astro(\.((sun|moon)(rise|set)|moon_phase|moon_illumination))?'
               || '|current\.air_quality(\.(co|no2|o3|so2|pm2_5|pm10|(us-epa|gb-defra)-index))?'
       END) AS declared
FROM payload_fields
WHERE feed <> 'archive'
GROUP BY feed, field, kind
