-- Each customer of a merge of batch 1: inserted, updated, unchanged or retained.
-- DuckDB, over views named after the landed tables.
WITH stg_customers AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM customers
)
, src AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 1)
SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
  CASE WHEN t.customer_id IS NULL THEN 'inserted' WHEN s.customer_id IS NULL THEN 'retained'
       WHEN t.full_name IS NOT DISTINCT FROM s.full_name AND t.city IS NOT DISTINCT FROM s.city AND t.country_code IS NOT DISTINCT FROM s.country_code THEN 'unchanged'
       ELSE 'updated' END AS change
FROM stg_customers t FULL OUTER JOIN src s ON t.customer_id = s.customer_id
