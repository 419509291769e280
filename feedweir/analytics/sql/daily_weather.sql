SELECT name, country, local_day, count(*) AS observations, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       avg(humidity) AS mean_humidity, max(wind_speed) AS max_wind_speed,
       max(precip_number) AS max_precip,
       first(weather_code ORDER BY code_count DESC, weather_code) AS usual_code
FROM (
    SELECT *, "localtime"::DATE AS local_day,
           count(weather_code) OVER (PARTITION BY name, country, local_day, weather_code)
               AS code_count
    FROM first_observations
)
GROUP BY ALL
