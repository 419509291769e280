SELECT msg_partition, msg_offset, id_in['datas'] AS data_id, id_in['request'] AS request_id,
       id_in['location'] AS location_id, id_in['current'] AS current_id,
       id_in['current_astro'] AS astro_id, id_in['current_air_quality'] AS quality_id,
       type, language, unit,
       name, country, region, lat, lon, timezone_id, "localtime", localtime_epoch, utc_offset,
       observation_time, temperature, weather_code, weather_icons, weather_descriptions,
       wind_speed, wind_degree, wind_dir, pressure, precip, humidity, cloudcover, feelslike,
       uv_index, visibility,
       sunrise, sunset, moonrise, moonset, moon_phase, moon_illumination,
       co, no2, o3, so2, pm2_5, pm10
FROM weather_rows NATURAL JOIN row_ids
