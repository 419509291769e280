-- The first message of each sale id, if it has a date, a positive quantity and a price from 0 up.
SELECT *, (quantity::DECIMAL(20, 0) * price)::DECIMAL(38, 2) AS amount
FROM (SELECT DISTINCT ON (sale_id) * FROM sale_rows WHERE sale_id IS NOT NULL ORDER BY sent)
WHERE sale_date IS NOT NULL AND quantity > 0 AND price >= 0
