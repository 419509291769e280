SELECT feed, msg_ts, msg_partition, msg_offset, sent, key_text, payload,
       document IS NULL AS unreadable,
       any_value(as_text) FILTER (field = 'station') AS station,
       any_value(as_local_time) FILTER (field = 'recorded_at') AS recorded_at,
       any_value(as_money) FILTER (field = 'temp_c') AS temp_c
FROM all_messages NATURAL LEFT JOIN payload_fields
WHERE feed = 'archive'
GROUP BY ALL
