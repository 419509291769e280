-- What approx_active_customers estimates.
WITH visits AS (
    SELECT sale_date, customer_id, count(*) AS copies FROM sale_rows
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT day AS sale_date, (sum(copies) FILTER (age = 0))::BIGINT AS messages,
       count(*) FILTER (age = 0) AS buyers_1d, count(DISTINCT customer_id) AS buyers_30d
FROM (SELECT *, sale_date + age::INT AS day FROM (SELECT *, unnest(range(30)) AS age FROM visits))
GROUP BY day
HAVING messages > 0
