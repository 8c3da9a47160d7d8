-- Customer dimension after merging batches 1 to 4 in order.
-- DuckDB, over views named after the landed tables.
WITH d0 AS (SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, * FROM (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customers)),
s1 AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 1),
d1 AS (
  SELECT d.customer_sk, d.customer_id, CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name, CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city, CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code FROM d0 d LEFT JOIN s1 s ON d.customer_id = s.customer_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM d0) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
  FROM s1 s WHERE s.customer_id NOT IN (SELECT customer_id FROM d0)
),
s2 AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 2),
d2 AS (
  SELECT d.customer_sk, d.customer_id, CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name, CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city, CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code FROM d1 d LEFT JOIN s2 s ON d.customer_id = s.customer_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM d1) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
  FROM s2 s WHERE s.customer_id NOT IN (SELECT customer_id FROM d1)
),
s3 AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 3),
d3 AS (
  SELECT d.customer_sk, d.customer_id, CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name, CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city, CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code FROM d2 d LEFT JOIN s3 s ON d.customer_id = s.customer_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM d2) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
  FROM s3 s WHERE s.customer_id NOT IN (SELECT customer_id FROM d2)
),
s4 AS (SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 4),
d4 AS (
  SELECT d.customer_sk, d.customer_id, CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name, CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city, CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code FROM d3 d LEFT JOIN s4 s ON d.customer_id = s.customer_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(customer_sk), 0) FROM d3) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
  FROM s4 s WHERE s.customer_id NOT IN (SELECT customer_id FROM d3)
)
SELECT * FROM d4
