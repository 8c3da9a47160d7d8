-- Customers and products after five loads that add placeholders for unknown ids, with their sales.
-- Keys follow the run in which an id first appears, extracts before placeholders, then the id.
-- DuckDB, over views named after the landed tables.
WITH customer_rows AS (
  SELECT 0 AS run, customer_id AS id, full_name AS name FROM customers
  UNION ALL SELECT batch_no, customer_id, full_name FROM customer_updates WHERE batch_no BETWEEN 1 AND 4
), product_rows AS (
  SELECT 0 AS run, product_id AS id, product_name AS name FROM products
  UNION ALL SELECT batch_no, product_id, product_name FROM product_updates WHERE batch_no BETWEEN 1 AND 4
), order_rows AS (
  SELECT 0 AS run, order_id, customer_id, order_date FROM order_headers
  UNION ALL SELECT batch_no, order_id, customer_id, order_date FROM later_order_headers WHERE batch_no BETWEEN 1 AND 4
), item_rows AS (
  SELECT 0 AS run, order_id, product_id, quantity, unit_price FROM order_items
  UNION ALL SELECT batch_no, order_id, product_id, quantity, unit_price FROM later_order_items WHERE batch_no BETWEEN 1 AND 4
), brought AS (
  SELECT 'customer' AS dimension, id, min(run) AS run, substr(arg_max(struct_pack(n := name), run).n, 1, 200) AS name FROM customer_rows GROUP BY id
  UNION ALL SELECT 'product', id, min(run), substr(arg_max(struct_pack(n := name), run).n, 1, 200) FROM product_rows GROUP BY id
), named AS (
  SELECT 'customer' AS dimension, customer_id AS id, min(run) AS run FROM order_rows WHERE customer_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'product', product_id, min(run) FROM item_rows WHERE product_id IS NOT NULL GROUP BY ALL
), members AS (
  SELECT dimension, id, coalesce(b.name, CASE WHEN b.id IS NULL THEN 'UNKNOWN' END) AS name,
         CASE WHEN b.run IS NULL OR n.run < b.run THEN n.run END AS placeholder_run,
         CASE WHEN n.run < b.run THEN b.run END AS filled_run,
         least(b.run, n.run) AS first_run
  FROM brought b FULL JOIN named n USING (dimension, id)
), fact AS (
  SELECT o.customer_id, i.product_id, CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) AS line_total
  FROM item_rows i JOIN (SELECT * FROM order_rows QUALIFY run = max(run) OVER (PARTITION BY order_id)) o USING (order_id)
  WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL
    AND CAST(date_trunc('second', o.order_date + INTERVAL 500 MILLISECOND) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), sales AS (
  SELECT 'customer' AS dimension, customer_id AS id, count(*) AS lines, sum(line_total) AS revenue FROM fact GROUP BY ALL
  UNION ALL SELECT 'product', product_id, count(*), sum(line_total) FROM fact GROUP BY ALL
)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY first_run, placeholder_run IS NOT NULL, id) AS INTEGER) AS surrogate_key,
       id AS business_id, name, placeholder_run, filled_run,
       coalesce(lines, 0) AS lines, CAST(coalesce(revenue, 0) AS DECIMAL(24,2)) AS revenue
FROM members LEFT JOIN sales USING (dimension, id)
