SELECT name, country, count(*) AS observations, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       max(pm2_5) AS max_pm2_5, max(local_time) AS latest_localtime
FROM service_calls
WHERE reason IS NULL
GROUP BY ALL
