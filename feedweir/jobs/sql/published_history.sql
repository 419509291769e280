-- The messages of publish_history without their payload, whose spelling is free.
SELECT file_name, 'my-topic' AS topic, 'weather' AS msg_key, text_in['station'] AS station,
       text_in['recorded_at'] AS recorded_at, text_in['sky'] AS sky, number_in['temp_c'] AS temp_c,
       int_in['humidity'] AS humidity, number_in['wind_kmh'] AS wind_kmh,
       text_in['remark'] AS remark
FROM file_rows
WHERE feed = 'history'
