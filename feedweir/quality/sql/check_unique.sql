SELECT table_name, column_name, value AS repeated_value, count(*) AS copies,
       count(DISTINCT fields) AS variants
FROM unique_values
GROUP BY ALL
HAVING copies > 1
