WITH days AS (
    SELECT name AS city, country, "localtime"::DATE AS sale_date,
           coalesce(bool_or(precip_number > 0), false) AS rainy,
           (floor(max(temperature) / 10) * 10)::INT AS temperature_band
    FROM weather_rows
    GROUP BY ALL
)
SELECT country, rainy, temperature_band, count(*) AS sale_count,
       count(DISTINCT customer_id) AS buyers, sum(amount) AS revenue
FROM counted_sales JOIN first_customers USING (customer_id)
    JOIN days USING (city, country, sale_date)
GROUP BY ALL
