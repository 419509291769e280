SELECT feed, msg_partition, lag(msg_offset) OVER own AS after_offset, msg_offset AS before_offset,
       before_offset - after_offset - 1 AS missing_messages,
       lag(msg_ts) OVER own AS after_ts, msg_ts AS before_ts
FROM all_messages
WINDOW own AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
