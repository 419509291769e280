WITH incoming AS (
    SELECT feed AS table_name, cell.key AS column_name, cell.value AS clashing_value,
           count(*) AS incoming_rows
    FROM (SELECT feed, unnest(map_entries(text_in)) AS cell FROM file_rows)
    GROUP BY ALL
), held AS (
    SELECT table_name, column_name, value AS clashing_value, count(*) AS stored_rows
    FROM unique_values
    GROUP BY ALL
)
SELECT * FROM incoming NATURAL JOIN held
