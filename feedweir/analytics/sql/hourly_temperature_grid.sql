WITH steps AS (
    SELECT name, country, "localtime" AS t0, temperature::HUGEINT AS v0,
           lead(t0) OVER own AS t1, lead(v0) OVER own AS v1, date_diff('minute', t0, t1) AS gap
    FROM first_observations
    WHERE temperature IS NOT NULL
    WINDOW own AS (PARTITION BY name, country ORDER BY "localtime")
), inner_hours AS (
    SELECT *, 100 * (v0 * gap + (v1 - v0) * date_diff('minute', t0, local_hour)) AS scaled
    FROM (SELECT *, unnest(range(date_trunc('hour', t0) + INTERVAL 1 HOUR, t1, INTERVAL 1 HOUR))
                        AS local_hour
          FROM steps WHERE gap <= 360)
)
SELECT name, country, t0 AS local_hour, v0::DECIMAL(12, 2) AS temperature, false AS interpolated
FROM steps WHERE minute(t0) = 0
UNION ALL
SELECT name, country, local_hour,
       (sign(scaled) * ((2 * abs(scaled) + gap) // (2 * gap))::BIGINT * 0.01)::DECIMAL(12, 2), true
FROM inner_hours
