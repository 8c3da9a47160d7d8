-- Customer dimension after two stand-in batches cut from customer and nation.
-- DuckDB, over views named after the landed tables.
WITH base AS (
  SELECT c_custkey AS customer_id, c_name AS full_name, n_name AS city, lpad(CAST(c_nationkey AS VARCHAR), 2, '0') AS country_code
  FROM customer JOIN nation ON c_nationkey = n_nationkey
), b1 AS (SELECT * FROM base WHERE customer_id % 3 <> 0),
b2 AS (SELECT customer_id, CASE WHEN customer_id % 2 = 0 THEN full_name || ' (renamed)' ELSE full_name END AS full_name, city, country_code
       FROM base WHERE customer_id % 5 <> 0),
d1 AS (SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, * FROM b1)
SELECT d.customer_sk, d.customer_id,
  CASE WHEN s.customer_id IS NULL THEN d.full_name ELSE s.full_name END AS full_name,
  CASE WHEN s.customer_id IS NULL THEN d.city ELSE s.city END AS city,
  CASE WHEN s.customer_id IS NULL THEN d.country_code ELSE s.country_code END AS country_code
FROM d1 d LEFT JOIN b2 s ON d.customer_id = s.customer_id
UNION ALL
SELECT CAST((SELECT max(customer_sk) FROM d1) + row_number() OVER (ORDER BY s.customer_id) AS INTEGER), s.customer_id, s.full_name, s.city, s.country_code
FROM b2 s WHERE s.customer_id NOT IN (SELECT customer_id FROM d1)
