-- Monthly revenue before and after a second load, and the orders added, removed and changed.
-- Ids stand for surrogate keys, which the second load keeps.
-- DuckDB, over views named after the landed tables.
WITH orders AS (
  SELECT 'before' AS version, order_id, customer_id, order_date FROM order_headers
  UNION ALL
  SELECT 'after', order_id, customer_id, order_date FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM later_order_headers WHERE batch_no = 1)
  UNION ALL
  SELECT 'after', order_id, customer_id, order_date FROM later_order_headers WHERE batch_no = 1
), items AS (
  SELECT version, order_id, product_id, quantity, unit_price FROM order_items, (VALUES ('before'), ('after')) v(version)
  UNION ALL
  SELECT 'after', order_id, product_id, quantity, unit_price FROM later_order_items WHERE batch_no = 1
), buyers AS (
  SELECT 'before' AS version, customer_id FROM customers
  UNION SELECT 'after', customer_id FROM customers UNION SELECT 'after', customer_id FROM customer_updates WHERE batch_no = 1
), goods AS (
  SELECT 'before' AS version, product_id FROM products
  UNION SELECT 'after', product_id FROM products UNION SELECT 'after', product_id FROM product_updates WHERE batch_no = 1
), fact AS (
  SELECT version, order_id, CAST(date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS DATE) AS day, customer_id, product_id, quantity, unit_price
  FROM items JOIN orders USING (version, order_id) JOIN buyers USING (version, customer_id) JOIN goods USING (version, product_id)
), kinds AS (
  SELECT order_id, day, customer_id, product_id, quantity, unit_price, count(*) FILTER (version = 'before') AS b, count(*) FILTER (version = 'after') AS a
  FROM fact WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' GROUP BY ALL
), per_order AS (
  SELECT year(day) AS y, month(day) AS m, order_id, sum(b) AS b, sum(a) AS a, bool_or(a <> b) AS differs,
         sum(b * CAST(quantity * unit_price AS DECIMAL(14,2))) AS rb, sum(a * CAST(quantity * unit_price AS DECIMAL(14,2))) AS ra
  FROM kinds GROUP BY ALL
)
SELECT CAST(y AS SMALLINT) AS year, CAST(m AS TINYINT) AS month,
       CAST(coalesce(sum(rb), 0) AS DECIMAL(24,2)) AS revenue_before, CAST(coalesce(sum(ra), 0) AS DECIMAL(24,2)) AS revenue_after,
       count(*) FILTER (b = 0) AS orders_added, count(*) FILTER (a = 0) AS orders_removed, count(*) FILTER (a > 0 AND b > 0 AND differs) AS orders_changed
FROM per_order GROUP BY y, m
