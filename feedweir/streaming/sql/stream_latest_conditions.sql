SELECT DISTINCT ON (name, country) name, country, msg_partition, msg_offset, "localtime",
       temperature, humidity, wind_speed, wind_dir, weather_descriptions, pm2_5
FROM weather_rows
WHERE name IS NOT NULL AND country IS NOT NULL AND "localtime" IS NOT NULL
ORDER BY "localtime" DESC, sent DESC
