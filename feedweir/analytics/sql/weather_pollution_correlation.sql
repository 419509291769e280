SELECT country, pollutant, measure, count(*) AS observations,
       IF(count(*) >= 3 AND count(DISTINCT level) > 1 AND count(DISTINCT value) > 1,
          corr(level, value), NULL) AS correlation
FROM first_observations
    UNPIVOT (level FOR pollutant IN (co, no2, o3, so2, pm2_5, pm10))
    UNPIVOT (value FOR measure IN (temperature, wind_speed, humidity, pressure))
WHERE level >= 0
GROUP BY ALL
