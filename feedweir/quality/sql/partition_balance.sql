SELECT feed, msg_partition, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(msg_offset) AS last_offset,
       max(msg_ts) AS last_sent, count(*) / avg(count(*)) OVER (PARTITION BY feed) AS load
FROM all_messages
GROUP BY feed, msg_partition
