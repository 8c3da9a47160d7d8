-- Each product of a merge of batch 1: inserted, updated, unchanged or retained.
-- DuckDB, over views named after the landed tables.
WITH cats AS (SELECT category_id, substr(category_name, 1, 100) AS category_name FROM categories),
t AS (SELECT p.product_id, substr(p.product_name, 1, 200) AS product_name, c.category_name, p.unit_price
      FROM products p LEFT JOIN cats c ON p.category_id = c.category_id),
s AS (SELECT u.product_id, substr(u.product_name, 1, 200) AS product_name, c.category_name, u.unit_price
      FROM product_updates u LEFT JOIN cats c ON u.category_id = c.category_id WHERE u.batch_no = 1)
SELECT coalesce(t.product_id, s.product_id) AS product_id,
  CASE WHEN t.product_id IS NULL THEN 'inserted' WHEN s.product_id IS NULL THEN 'retained'
       WHEN t.product_name IS NOT DISTINCT FROM s.product_name AND t.category_name IS NOT DISTINCT FROM s.category_name
            AND t.unit_price IS NOT DISTINCT FROM s.unit_price THEN 'unchanged'
       ELSE 'updated' END AS change
FROM t FULL OUTER JOIN s ON t.product_id = s.product_id
