WITH mistyped AS (
    SELECT DISTINCT feed, msg_partition, msg_offset, true AS is_mistyped
    FROM (SELECT *, feed || '.' || field AS path FROM payload_fields)
    WHERE kind <> 'null' AND CASE
        WHEN path IN ('customers.age', 'sales.quantity', 'weather.current.astro.moon_illumination')
            OR regexp_full_match(path, 'weather.current.(temperature|weather_code|wind_speed'
                || '|wind_degree|pressure|precip|humidity|cloudcover|feelslike|uv_index'
                || '|visibility)')
            THEN as_int IS NULL
        WHEN path = 'weather.location.localtime_epoch' THEN as_bigint IS NULL
        WHEN path IN ('products.price', 'products.cost', 'sales.price') THEN as_number IS NULL
        WHEN regexp_full_match(path, 'weather.current.weather_(icons|descriptions)')
            THEN kind <> 'array'
        WHEN regexp_full_match(path, 'weather.(request|location|current(.astro|.air_quality)?)')
            THEN kind <> 'object'
    END
)
SELECT feed, msg_partition, msg_offset,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN document IS NULL THEN 'malformed'
            WHEN is_mistyped THEN 'wrong_type' END AS reason,
       payload
FROM all_messages NATURAL LEFT JOIN mistyped
WHERE feed <> 'archive' AND reason IS NOT NULL
