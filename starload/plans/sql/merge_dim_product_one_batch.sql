-- Product dimension after merging batch 1: matched rows take the batch's values, new ids are numbered on.
-- DuckDB, over views named after the landed tables.
WITH cats AS (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_sk, p.product_id,
         substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price
  FROM products p LEFT JOIN cats c ON p.category_id = c.category_id
), src AS (
  SELECT u.product_id, substr(u.product_name, 1, 200) AS product_name, c.category_name, u.unit_price
  FROM product_updates u LEFT JOIN cats c ON u.category_id = c.category_id WHERE u.batch_no = 1
)
SELECT d.product_sk, d.product_id,
  CASE WHEN s.product_id IS NULL THEN d.product_name ELSE s.product_name END AS product_name,
  CASE WHEN s.product_id IS NULL THEN d.category_name ELSE s.category_name END AS category_name,
  CASE WHEN s.product_id IS NULL THEN d.unit_price ELSE s.unit_price END AS unit_price
FROM dim d LEFT JOIN src s ON d.product_id = s.product_id
UNION ALL
SELECT CAST((SELECT max(product_sk) FROM dim) + row_number() OVER (ORDER BY s.product_id) AS INTEGER),
       s.product_id, s.product_name, s.category_name, s.unit_price
FROM src s WHERE s.product_id NOT IN (SELECT product_id FROM dim)
