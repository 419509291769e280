-- Each line with its cells, and with the names in its file's header.
SELECT *, first(cells) OVER file AS names, line_no > first(line_no) OVER file AND line_text <> ''
           AS is_data
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: IF(c LIKE '"%"', replace(c[2:-2], '""', '"'), c)) AS cells
    FROM csv_lines
)
WINDOW file AS (PARTITION BY feed, file_name ORDER BY line_no)
