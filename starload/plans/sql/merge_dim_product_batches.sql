-- Product dimension after merging batches 1 to 4 in order.
-- DuckDB, over views named after the landed tables.
WITH d0 AS (SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_sk, * FROM (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price FROM products p LEFT JOIN (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories) c ON p.category_id = c.category_id)),
s1 AS (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price FROM product_updates p LEFT JOIN (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories) c ON p.category_id = c.category_id WHERE p.batch_no = 1),
d1 AS (
  SELECT d.product_sk, d.product_id, CASE WHEN s.product_id IS NULL THEN d.product_name ELSE s.product_name END AS product_name, CASE WHEN s.product_id IS NULL THEN d.category_name ELSE s.category_name END AS category_name, CASE WHEN s.product_id IS NULL THEN d.unit_price ELSE s.unit_price END AS unit_price FROM d0 d LEFT JOIN s1 s ON d.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_sk), 0) FROM d0) + row_number() OVER (ORDER BY s.product_id) AS INTEGER), s.product_id, s.product_name, s.category_name, s.unit_price
  FROM s1 s WHERE s.product_id NOT IN (SELECT product_id FROM d0)
),
s2 AS (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price FROM product_updates p LEFT JOIN (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories) c ON p.category_id = c.category_id WHERE p.batch_no = 2),
d2 AS (
  SELECT d.product_sk, d.product_id, CASE WHEN s.product_id IS NULL THEN d.product_name ELSE s.product_name END AS product_name, CASE WHEN s.product_id IS NULL THEN d.category_name ELSE s.category_name END AS category_name, CASE WHEN s.product_id IS NULL THEN d.unit_price ELSE s.unit_price END AS unit_price FROM d1 d LEFT JOIN s2 s ON d.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_sk), 0) FROM d1) + row_number() OVER (ORDER BY s.product_id) AS INTEGER), s.product_id, s.product_name, s.category_name, s.unit_price
  FROM s2 s WHERE s.product_id NOT IN (SELECT product_id FROM d1)
),
s3 AS (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price FROM product_updates p LEFT JOIN (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories) c ON p.category_id = c.category_id WHERE p.batch_no = 3),
d3 AS (
  SELECT d.product_sk, d.product_id, CASE WHEN s.product_id IS NULL THEN d.product_name ELSE s.product_name END AS product_name, CASE WHEN s.product_id IS NULL THEN d.category_name ELSE s.category_name END AS category_name, CASE WHEN s.product_id IS NULL THEN d.unit_price ELSE s.unit_price END AS unit_price FROM d2 d LEFT JOIN s3 s ON d.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_sk), 0) FROM d2) + row_number() OVER (ORDER BY s.product_id) AS INTEGER), s.product_id, s.product_name, s.category_name, s.unit_price
  FROM s3 s WHERE s.product_id NOT IN (SELECT product_id FROM d2)
),
s4 AS (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price FROM product_updates p LEFT JOIN (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories) c ON p.category_id = c.category_id WHERE p.batch_no = 4),
d4 AS (
  SELECT d.product_sk, d.product_id, CASE WHEN s.product_id IS NULL THEN d.product_name ELSE s.product_name END AS product_name, CASE WHEN s.product_id IS NULL THEN d.category_name ELSE s.category_name END AS category_name, CASE WHEN s.product_id IS NULL THEN d.unit_price ELSE s.unit_price END AS unit_price FROM d3 d LEFT JOIN s4 s ON d.product_id = s.product_id
  UNION ALL
  SELECT CAST((SELECT coalesce(max(product_sk), 0) FROM d3) + row_number() OVER (ORDER BY s.product_id) AS INTEGER), s.product_id, s.product_name, s.category_name, s.unit_price
  FROM s4 s WHERE s.product_id NOT IN (SELECT product_id FROM d3)
)
SELECT * FROM d4
