-- What each of the ten tables holds once every message is ingested.
WITH blanks (table_name, stored_rows, blank_rows) AS (
    SELECT 'archive', count(*), count_if(msg_value IS NULL) FROM archive_records
    UNION ALL
    SELECT 'customers', count(*), count_if(
        coalesce(customer_id, customer_name, age::TEXT, gender, email, city, country) IS NULL)
    FROM customer_rows
    UNION ALL
    SELECT 'products', count(*), count_if(
        coalesce(product_id, product_name, category) IS NULL AND coalesce(price, cost) IS NULL)
    FROM product_rows
    UNION ALL
    SELECT 'sales', count(*), count_if(
        coalesce(sale_id, product_id, customer_id, sale_date::TEXT) IS NULL
        AND coalesce(quantity, sent_price) IS NULL)
    FROM sale_rows
    UNION ALL
    SELECT unnest(['request', 'location', 'current_astro', 'current_air_quality', 'current',
                   'datas']),
        count(*),
        unnest([
            count_if(coalesce(type, language, unit) IS NULL),
            count_if(coalesce(name, country, region, lat, lon, timezone_id, "localtime"::TEXT,
                              localtime_epoch::TEXT, utc_offset) IS NULL),
            count_if(coalesce(sunrise, sunset, moonrise, moonset) IS NULL
                     AND moon_phase IS NULL AND moon_illumination IS NULL),
            count_if(coalesce(co, no2, o3, so2, pm2_5, pm10) IS NULL),
            count_if(coalesce(observation_time, wind_dir) IS NULL
                     AND coalesce(weather_icons, weather_descriptions) IS NULL
                     AND coalesce(temperature, weather_code, wind_speed, wind_degree, pressure,
                                  precip, humidity, cloudcover, feelslike, uv_index,
                                  visibility) IS NULL),
            0])
    FROM weather_rows
)
SELECT table_name, stored_rows, stored_rows AS messages,
       coalesce(blank_rows, 0)::BIGINT AS blank_rows
FROM blanks
