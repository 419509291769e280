SELECT msg_partition, msg_offset, id_in['datas'] AS data_id, 6::BIGINT AS stored_rows, unit, name,
       temperature, moon_phase, pm2_5
FROM weather_rows NATURAL JOIN row_ids
