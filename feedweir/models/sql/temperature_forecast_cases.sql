-- The rows of forecast_temperature without the prediction.
WITH readings AS (
    SELECT name, country, "localtime", temperature FROM first_observations
    WHERE temperature IS NOT NULL
)
SELECT later.*, earlier.temperature AS baseline
FROM readings later ASOF JOIN readings earlier
    ON earlier.name = later.name AND earlier.country = later.country
    AND later."localtime" - INTERVAL 6 HOURS >= earlier."localtime"
WHERE later."localtime" >= '2023-03-23'
