SELECT DISTINCT ON (name, country, "localtime") * FROM weather_rows
WHERE name IS NOT NULL AND country IS NOT NULL AND "localtime" IS NOT NULL
ORDER BY sent
