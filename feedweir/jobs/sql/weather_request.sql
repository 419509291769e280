SELECT msg_partition, msg_offset, id_in['request'] AS request_id, type, language, unit
FROM weather_rows NATURAL JOIN row_ids
