SELECT country, date_trunc('hour', "localtime") AS local_hour, count(*) AS messages,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, max(pm2_5) FILTER (pm2_5 >= 0) AS max_pm2_5
FROM weather_rows
WHERE country IS NOT NULL AND "localtime" IS NOT NULL
GROUP BY ALL
