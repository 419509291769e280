SELECT msg_partition, msg_offset, id_in['datas'] AS data_id, id_in['request'] AS request_id,
       id_in['location'] AS location_id, id_in['current'] AS current_id, type, name, temperature
FROM weather_rows NATURAL JOIN row_ids
