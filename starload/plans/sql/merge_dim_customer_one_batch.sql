-- Customer dimension after merging batch 1: matched rows overwritten, new ids numbered on.
-- DuckDB, over views named after the landed tables.
WITH stg_customers AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM customers
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, customer_id, full_name, city, country_code FROM stg_customers
)
, src AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 1),
top AS (SELECT max(customer_sk) AS m FROM dim_customer)
SELECT d.customer_sk, d.customer_id,
  CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name,
  CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city,
  CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code
FROM dim_customer d LEFT JOIN src s ON d.customer_id = s.customer_id
UNION ALL
SELECT CAST((SELECT m FROM top) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
FROM src s WHERE s.customer_id NOT IN (SELECT customer_id FROM dim_customer)
