WITH days AS (
    SELECT DISTINCT ON (name, country, local_day) name, country, "localtime"::DATE AS local_day,
           sunrise, sunset, (date_diff('minute', sunrise, sunset)::INT + 1440) % 1440 AS length,
           moon_phase, moon_illumination
    FROM first_observations
    WHERE sunrise IS NOT NULL AND sunset IS NOT NULL
    ORDER BY "localtime" DESC
)
SELECT d.name, d.country, d.local_day, strftime(d.sunrise, '%H:%M:%S') AS sunrise,
       strftime(d.sunset, '%H:%M:%S') AS sunset, d.length AS daylight_minutes,
       d.length - eve.length AS change_minutes, d.moon_phase, d.moon_illumination
FROM days d
LEFT JOIN days eve ON eve.name = d.name AND eve.country = d.country
    AND eve.local_day = d.local_day - 1
