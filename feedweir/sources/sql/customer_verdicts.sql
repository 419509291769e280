WITH alone AS (
    SELECT *, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN customer_id IS NULL OR customer_name IS NULL THEN 'not_null'
        WHEN length(gender) > 10 OR greatest(length(customer_id), length(customer_name),
            length(email), length(city), length(country)) > 255 THEN 'misfit'
        WHEN age < 0 OR gender NOT IN ('Male', 'Female', 'Other') THEN 'check'
    END AS own_fault
    FROM customer_rows
), keyed AS (
    SELECT *, coalesce(own_fault, IF(
        row_number() OVER (PARTITION BY own_fault, customer_id ORDER BY sent) > 1,
        'duplicate_key', NULL)) AS fault
    FROM alone
)
SELECT *, coalesce(fault, IF(
    email IS NOT NULL AND row_number() OVER (PARTITION BY fault, email ORDER BY sent) > 1,
    'duplicate_email', 'accepted')) AS verdict
FROM keyed
