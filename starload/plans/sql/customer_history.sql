-- Periods of equal name, city and country per customer, from the customers table (batch 0) through the later extracts.
-- DuckDB, over views named after the landed tables.
WITH states AS (
  SELECT customer_id, 0 AS batch, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customers
  UNION ALL
  SELECT customer_id, CAST(batch_no AS INTEGER), substr(full_name, 1, 200), substr(city, 1, 100), rpad(country_code, 2, ' ') FROM customer_updates
), before AS (
  SELECT *, lag(batch) OVER w AS old_batch, lag(full_name) OVER w AS old_name, lag(city) OVER w AS old_city, lag(country_code) OVER w AS old_country
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY batch)
), opened AS (
  SELECT * FROM before
  WHERE old_batch IS NULL OR full_name IS DISTINCT FROM old_name OR city IS DISTINCT FROM old_city OR country_code IS DISTINCT FROM old_country
)
SELECT customer_id, batch AS from_batch, lead(batch) OVER (PARTITION BY customer_id ORDER BY batch) AS to_batch, full_name, city, country_code
FROM opened
