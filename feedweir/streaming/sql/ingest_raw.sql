SELECT msg_partition, msg_offset, key_text AS msg_key, coalesce(key_text, id_in['archive']) AS id,
       payload AS value
FROM all_messages NATURAL JOIN row_ids
WHERE feed = 'archive'
