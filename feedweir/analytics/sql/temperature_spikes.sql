SELECT *, median(abs(temperature - median_temperature)) OVER (PARTITION BY name, country)
              AS median_deviation,
       abs(temperature - median_temperature) / greatest(median_deviation, 1) AS score
FROM (
    SELECT name, country, "localtime", temperature,
           median(temperature::DOUBLE) OVER (PARTITION BY name, country) AS median_temperature
    FROM first_observations
    WHERE temperature IS NOT NULL
)
QUALIFY score > 5
