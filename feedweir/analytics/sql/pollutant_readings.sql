-- The sorted values whose quantiles approx_pollutant_quantiles estimates.
SELECT country, pollutant, list(level ORDER BY level) AS levels
FROM weather_rows UNPIVOT (level FOR pollutant IN (co, no2, o3, so2, pm2_5, pm10))
WHERE country IS NOT NULL AND level >= 0
GROUP BY ALL
