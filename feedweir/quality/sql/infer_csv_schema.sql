WITH spread AS (
    SELECT *, IF(is_data, nullif(cells[column_no], ''), NULL) AS cell
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
          FROM file_lines)
)
SELECT feed, file_name, column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
           WHEN count(try_cast(regexp_extract(cell, '^[ 0-9.eE+-]+$') AS DOUBLE)) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS filled_cells, count(*) FILTER (is_data AND cell IS NULL) AS empty_cells
FROM spread
GROUP BY ALL
