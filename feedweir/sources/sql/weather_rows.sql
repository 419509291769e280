SELECT feed, msg_ts, msg_partition, msg_offset, sent, key_text, document IS NULL AS unreadable,
       any_value(as_text) FILTER (field = 'request.type') AS type,
       any_value(as_text) FILTER (field = 'request.language') AS language,
       any_value(as_text) FILTER (field = 'request.unit') AS unit,
       any_value(as_text) FILTER (field = 'location.name') AS name,
       any_value(as_text) FILTER (field = 'location.country') AS country,
       any_value(as_text) FILTER (field = 'location.region') AS region,
       any_value(as_text) FILTER (field = 'location.lat') AS lat,
       any_value(as_text) FILTER (field = 'location.lon') AS lon,
       any_value(as_text) FILTER (field = 'location.timezone_id') AS timezone_id,
       any_value(as_local_time) FILTER (field = 'location.localtime') AS "localtime",
       any_value(as_bigint) FILTER (field = 'location.localtime_epoch') AS localtime_epoch,
       any_value(as_text) FILTER (field = 'location.utc_offset') AS utc_offset,
       any_value(as_numeral) FILTER (field = 'location.lat') AS lat_number,
       any_value(as_numeral) FILTER (field = 'location.lon') AS lon_number,
       any_value(as_numeral) FILTER (field = 'location.utc_offset') AS offset_number,
       any_value(strftime(as_clock, '%H:%M:%S')) FILTER (field = 'current.observation_time')
           AS observation_time,
       any_value(as_int) FILTER (field = 'current.temperature') AS temperature,
       any_value(as_int) FILTER (field = 'current.weather_code') AS weather_code,
       any_value(as_list) FILTER (field = 'current.weather_icons') AS weather_icons,
       any_value(as_list) FILTER (field = 'current.weather_descriptions') AS weather_descriptions,
       any_value(as_int) FILTER (field = 'current.wind_speed') AS wind_speed,
       any_value(as_int) FILTER (field = 'current.wind_degree') AS wind_degree,
       any_value(as_text) FILTER (field = 'current.wind_dir') AS wind_dir,
       any_value(as_int) FILTER (field = 'current.pressure') AS pressure,
       any_value(as_int) FILTER (field = 'current.precip') AS precip,
       any_value(as_number) FILTER (field = 'current.precip') AS precip_number,
       any_value(as_int) FILTER (field = 'current.humidity') AS humidity,
       any_value(as_int) FILTER (field = 'current.cloudcover') AS cloudcover,
       any_value(as_int) FILTER (field = 'current.feelslike') AS feelslike,
       any_value(as_int) FILTER (field = 'current.uv_index') AS uv_index,
       any_value(as_int) FILTER (field = 'current.visibility') AS visibility,
       any_value(as_clock) FILTER (field = 'current.astro.sunrise') AS sunrise,
       any_value(as_clock) FILTER (field = 'current.astro.sunset') AS sunset,
       any_value(as_clock) FILTER (field = 'current.astro.moonrise') AS moonrise,
       any_value(as_clock) FILTER (field = 'current.astro.moonset') AS moonset,
       any_value(as_text) FILTER (field = 'current.astro.moon_phase') AS moon_phase,
       any_value(as_int) FILTER (field = 'current.astro.moon_illumination') AS moon_illumination,
       any_value(as_numeral) FILTER (field = 'current.air_quality.co') AS co,
       any_value(as_numeral) FILTER (field = 'current.air_quality.no2') AS no2,
       any_value(as_numeral) FILTER (field = 'current.air_quality.o3') AS o3,
       any_value(as_numeral) FILTER (field = 'current.air_quality.so2') AS so2,
       any_value(as_numeral) FILTER (field = 'current.air_quality.pm2_5') AS pm2_5,
       any_value(as_numeral) FILTER (field = 'current.air_quality.pm10') AS pm10
FROM all_messages NATURAL LEFT JOIN payload_fields
WHERE feed = 'weather'
GROUP BY ALL
