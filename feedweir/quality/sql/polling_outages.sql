WITH ordered AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER own AS successes,
           row_number() OVER own AS position,
           lead(fetched_at) OVER own AS next_at
    FROM service_calls
    WINDOW own AS (PARTITION BY place ORDER BY fetched_at, call_id)
)
SELECT first(call_id ORDER BY position) AS first_call_id, place, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, last(next_at ORDER BY position) AS recovered_at,
       count(*) AS failed_calls, count(*) FILTER (reason = 'bad_status') AS bad_status_calls
FROM ordered
WHERE reason IS NOT NULL
GROUP BY place, successes
