SELECT name, country,
       last(region ORDER BY sent) FILTER (region <> '') AS region,
       last(timezone_id ORDER BY sent) FILTER (timezone_id <> '') AS timezone_id,
       (last(lat_number ORDER BY sent) FILTER (abs(lat_number) <= 90))::TEXT::DECIMAL(10, 6) AS lat,
       (last(lon_number ORDER BY sent) FILTER (abs(lon_number) <= 180))::TEXT::DECIMAL(10, 6)
           AS lon,
       count(*) AS messages, min("localtime") AS first_localtime, max("localtime") AS last_localtime
FROM weather_rows
WHERE name IS NOT NULL AND country IS NOT NULL
GROUP BY name, country
