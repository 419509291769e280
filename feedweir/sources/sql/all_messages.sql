-- Every message of every topic. document is the payload if that is a JSON object.
SELECT feed, topic, msg_ts, msg_partition, msg_offset,
       (msg_ts, msg_partition, msg_offset) AS sent,
       decode(msg_key) AS key_text,
       decode(msg_value) AS payload,
       CASE WHEN regexp_matches(payload, '^\s*\{') AND json_valid(payload) THEN payload END
           AS document
FROM (
    SELECT 'sales' AS feed, * FROM sale_records
    UNION ALL BY NAME SELECT 'customers' AS feed, * FROM customer_records
    UNION ALL BY NAME SELECT 'products' AS feed, * FROM product_records
    UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_records
    UNION ALL BY NAME SELECT 'archive' AS feed, * FROM archive_records
)
