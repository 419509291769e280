WITH RECURSIVE places AS (
    SELECT DISTINCT ON (name, country) [name, country] AS place, lat_number AS lat,
           lon_number AS lon
    FROM weather_rows
    WHERE name IS NOT NULL AND country IS NOT NULL
      AND abs(lat_number) <= 90 AND abs(lon_number) <= 180
    ORDER BY sent DESC
), neighbours AS (
    SELECT a.place AS near, b.place AS far
    FROM places a JOIN places b ON 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 25
), reached (place, other) AS (
    SELECT place, place FROM places
    UNION SELECT place, far FROM reached JOIN neighbours ON near = other
)
SELECT place[1] AS name, place[2] AS country, lat, lon, min(other)[1] AS area_name,
       min(other)[2] AS area_country, count(*) AS area_size
FROM places JOIN reached USING (place)
GROUP BY place, lat, lon
