WITH problems AS (
    SELECT feed, msg_partition, msg_offset, list(problem) AS found FROM misfit_fields GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN unreadable THEN 'unreadable'
                   WHEN 'too_long' IN found THEN 'too_long'
                   WHEN 'not_a_number' IN found THEN 'not_a_number'
                   WHEN 'overflow' IN found THEN 'overflow'
                   ELSE 'accepted' END AS verdict
    FROM weather_rows NATURAL LEFT JOIN problems
)
SELECT msg_partition, msg_offset, verdict, type, language, unit, name, country,
       try_cast(lat_number::TEXT AS DECIMAL(10, 6)) AS lat,
       try_cast(lon_number::TEXT AS DECIMAL(10, 6)) AS lon,
       "localtime", observation_time, temperature, wind_dir,
       strftime(COLUMNS('^((sun|moon)(rise|set))$'), '%H:%M:%S') AS '\1',
       moon_phase, try_cast(moon_illumination AS DECIMAL(5, 2)) AS moon_illumination,
       try_cast(COLUMNS('^(co|no2|o3|so2|pm2_5|pm10)$')::TEXT AS DECIMAL(10, 2)) AS '\1'
FROM judged WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT msg_partition, msg_offset, verdict FROM judged WHERE verdict <> 'accepted'
