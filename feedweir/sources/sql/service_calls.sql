-- Each call once, with the reason why it cannot be published, and what it says if it can.
SELECT *,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_valid(body) IS NOT TRUE THEN 'unparsable'
            WHEN NOT list_contains(json_keys(IF(json_valid(body), body, NULL)), 'current')
                THEN 'missing_key'
       END AS reason,
       IF(reason IS NULL, body, NULL) AS usable,
       usable ->> '$.location.name' AS name,
       usable ->> '$.location.country' AS country,
       try_strptime(regexp_extract(usable ->> '$.location.localtime',
                                   '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M') AS local_time,
       IF(json_type(usable, '$.current.temperature') IN ('BIGINT', 'UBIGINT'),
          try_cast(usable ->> '$.current.temperature' AS INT), NULL) AS temperature,
       try_cast(regexp_extract(usable ->> '$.current.air_quality.pm2_5', '^[ 0-9.eE+-]+$')
           AS DOUBLE)
           AS pm2_5
FROM (SELECT DISTINCT * FROM api_responses)
