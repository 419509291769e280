WITH days AS (
    SELECT feed, unnest(generate_series(min(msg_ts)::DATE, max(msg_ts)::DATE, INTERVAL 1 DAY))::DATE
                     AS batch_day
    FROM all_messages
    GROUP BY feed
)
SELECT days.feed, batch_day, count(msg_ts) AS messages,
       count(msg_ts) - count(key_text) AS null_keys,
       count(msg_ts) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(msg_ts) = 0 AS skipped
FROM days LEFT JOIN all_messages m ON m.feed = days.feed AND msg_ts::DATE = batch_day
GROUP BY ALL
