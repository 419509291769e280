WITH high AS (
    SELECT name, country, "localtime" AS seen_at, pm2_5,
           seen_at - lag(seen_at) OVER (PARTITION BY name, country ORDER BY seen_at) AS gap
    FROM weather_rows
    WHERE name IS NOT NULL AND country IS NOT NULL AND seen_at IS NOT NULL AND pm2_5 > 35
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 6 HOURS)
                  OVER (PARTITION BY name, country ORDER BY seen_at) AS episode
    FROM high
)
SELECT name, country, min(seen_at) AS started_at, max(seen_at) AS ended_at,
       count(*) AS high_readings, max(pm2_5) AS peak_pm2_5
FROM numbered
GROUP BY name, country, episode
