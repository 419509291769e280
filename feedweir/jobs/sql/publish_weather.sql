SELECT call_id, 'weather-topic' AS topic, NULL::TEXT AS msg_key, body AS msg_value, name,
       temperature
FROM service_calls
WHERE reason IS NULL
