WITH delays AS (
    SELECT msg_ts, IF(abs(offset_number) <= 14, offset_number, NULL) AS hours,
           epoch(date_trunc('second', msg_ts))::BIGINT - epoch("localtime")::BIGINT
               + 60 * round(hours::TEXT::DECIMAL(18, 12) * 60)::BIGINT AS delay
    FROM weather_rows
)
SELECT date_trunc('hour', msg_ts) AS arrival_hour, count(*) AS messages,
       count(*) - count(delay) AS untimed, count(*) FILTER (delay > 3600) AS late,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
