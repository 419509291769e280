SELECT grouping(country, gender, age_band)::INT AS summed_over, country, gender, age_band,
       count(DISTINCT customer_id) AS buyers, count(*) AS sale_count, sum(amount) AS revenue
FROM counted_sales
JOIN (SELECT *, IF(age >= 0, age - age % 10, NULL) AS age_band FROM first_customers)
    USING (customer_id)
GROUP BY CUBE (country, gender, age_band)
HAVING sale_count > 0
