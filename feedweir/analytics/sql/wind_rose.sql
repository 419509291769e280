SELECT name, country, round(wind_degree / 22.5)::INT % 16 AS sector, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY name, country) AS place_share,
       avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM first_observations
WHERE wind_speed > 0 AND wind_degree BETWEEN 0 AND 360
GROUP BY name, country, sector
