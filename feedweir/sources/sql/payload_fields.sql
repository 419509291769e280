-- Every named value outside of arrays, with each way of reading it.
SELECT feed, msg_ts, msg_partition, msg_offset,
       replace(substr(node.fullkey, 3), '"', '') AS field,
       CASE node.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'integer'
           WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN IF(regexp_full_match(node.value, '-?\d+'), 'integer', 'fraction')
           ELSE lower(node.type)
       END AS kind,
       node.value ->> '$' AS as_text,
       IF(kind = 'array', node.value ->> '$[*]', NULL) AS as_list,
       IF(kind = 'integer', try_cast(as_text AS INT), NULL) AS as_int,
       IF(kind = 'integer', try_cast(as_text AS BIGINT), NULL) AS as_bigint,
       IF(kind IN ('integer', 'fraction'), try_cast(as_text AS DOUBLE), NULL) AS as_number,
       try_cast(as_number::VARCHAR AS DECIMAL(10, 2)) AS as_money,
       IF(regexp_full_match(as_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(as_text AS DOUBLE), NULL) AS as_numeral,
       try_strptime(regexp_replace(trim(as_text), '^(\d+-\d+-\d+)[T ].*', '\1'),
                    ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE AS as_date,
       IF(regexp_full_match(as_text, '\d{4}-\d\d-\d\d \d\d:\d\d'),
          try_strptime(as_text, '%Y-%m-%d %H:%M'), NULL) AS as_local_time,
       IF(regexp_full_match(upper(as_text), '(0[1-9]|1[0-2]):[0-5]\d [AP]M'),
          try_strptime('1970-01-01 ' || upper(as_text), '%Y-%m-%d %I:%M %p'), NULL) AS as_clock
FROM all_messages, json_tree(document) AS node
WHERE node.key IS NOT NULL AND NOT contains(node.fullkey, '[')
