SELECT msg_partition, msg_offset, id_in['current'] AS current_id,
       id_in['current_astro'] AS astro_id,
       id_in['current_air_quality'] AS quality_id, observation_time, temperature, weather_code,
       weather_icons, weather_descriptions, wind_speed, wind_degree, wind_dir, pressure, precip,
       humidity, cloudcover, feelslike, uv_index, visibility
FROM weather_rows NATURAL JOIN row_ids
