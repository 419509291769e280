SELECT msg_partition, msg_offset, id_in['location'] AS location_id, name, country, region, lat, lon,
       timezone_id, "localtime", localtime_epoch, utc_offset
FROM weather_rows NATURAL JOIN row_ids
