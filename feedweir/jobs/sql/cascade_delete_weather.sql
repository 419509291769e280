SELECT msg_partition, msg_offset, true AS has_request, has_location, has_astro, has_air_quality,
       has_astro AND has_air_quality AS has_current, has_current AND has_location AS has_datas
FROM (
    SELECT msg_partition, msg_offset,
           NOT EXISTS (SELECT * FROM delete_requests WHERE target_table = 'location'
                       AND target_key = name) AS has_location,
           sunrise IS NOT NULL AS has_astro,
           (co < 0 OR no2 < 0 OR o3 < 0 OR so2 < 0 OR pm2_5 < 0 OR pm10 < 0) IS NOT TRUE
               AS has_air_quality
    FROM weather_rows
)
