WITH months AS (
    SELECT station, date_trunc('month', recorded_at)::DATE AS reading_month, count(*) AS readings,
           min(temp_c) AS min_temp, max(temp_c) AS max_temp, sum((temp_c * 100)::BIGINT) AS cents,
           sum(cents) OVER all_years AS all_cents, sum(readings) OVER all_years AS all_readings
    FROM (SELECT DISTINCT payload, station, recorded_at, temp_c FROM archive_rows)
    WHERE station IS NOT NULL AND recorded_at IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY station, reading_month
    WINDOW all_years AS (PARTITION BY station, month(reading_month))
)
SELECT station, reading_month, readings, min_temp, max_temp,
       (sign(cents) * ((2 * abs(cents) + readings) // (2 * readings))::BIGINT
           * 0.01)::DECIMAL(10, 2) AS mean_temp,
       (sign(all_cents) * ((2 * abs(all_cents) + all_readings) // (2 * all_readings))::BIGINT
           * 0.01)::DECIMAL(10, 2) AS normal_temp
FROM months
