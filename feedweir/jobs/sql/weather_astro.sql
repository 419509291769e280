SELECT msg_partition, msg_offset, id_in['current_astro'] AS astro_id, sunrise, sunset, moonrise,
       moonset, moon_phase, moon_illumination
FROM weather_rows NATURAL JOIN row_ids
