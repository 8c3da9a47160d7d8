-- Customer dimension loaded from empty: keys in ascending customer_id.
-- DuckDB, over views named after the landed tables.
WITH stg_customers AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM customers
)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, customer_id, full_name, city, country_code FROM stg_customers
