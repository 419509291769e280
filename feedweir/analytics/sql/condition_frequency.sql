SELECT country, description, count(DISTINCT sent) AS observations, count(DISTINCT name) AS places,
       observations / any_value(total) AS country_share
FROM (
    SELECT name, country, sent, count(*) OVER (PARTITION BY country) AS total,
           lower(trim(unnest(weather_descriptions), ' ')) AS description
    FROM first_observations
)
WHERE description <> ''
GROUP BY country, description
