-- The observations that impute_pm25 learns from or estimates.
SELECT name, country, "localtime",
       CASE WHEN (pm2_5 >= 0) IS NOT TRUE THEN 'missing'
            WHEN "localtime" >= '2023-03-23' THEN 'holdout'
            ELSE 'training' END AS row_use,
       IF(pm2_5 >= 0, pm2_5, NULL) AS pm2_5
FROM first_observations
WHERE pm10 >= 0
