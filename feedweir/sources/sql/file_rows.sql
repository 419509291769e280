-- Each data line with its cells by header name, read as text, as ints and as numbers.
SELECT feed, file_name, line_no,
       list_transform(names, lambda name, position: nullif(cells[position], '')) AS texts,
       map(names, texts) AS text_in,
       map(names, list_transform(texts, lambda t: try_cast(regexp_extract(t, '^[+-]?\d+$') AS INT)))
           AS int_in,
       map(names, list_transform(texts,
           lambda t: try_cast(regexp_extract(t, '^[ 0-9.eE+-]+$') AS DOUBLE))) AS number_in
FROM file_lines
WHERE is_data
