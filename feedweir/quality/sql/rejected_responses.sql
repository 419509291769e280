SELECT call_id, place, fetched_at, status_code, reason FROM service_calls WHERE reason IS NOT NULL
