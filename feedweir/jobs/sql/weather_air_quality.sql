SELECT msg_partition, msg_offset, id_in['current_air_quality'] AS quality_id,
       co, no2, o3, so2, pm2_5, pm10
FROM weather_rows NATURAL JOIN row_ids
