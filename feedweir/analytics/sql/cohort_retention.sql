WITH members AS (
    SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM counted_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(amount) AS revenue
FROM counted_sales JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
