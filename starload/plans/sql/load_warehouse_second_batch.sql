-- Both dimensions after a second load from the first later batch, with the sales booked on each key.
-- DuckDB, over views named after the landed tables.
WITH c0 AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS sk, customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customers
), cu AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code FROM customer_updates WHERE batch_no = 1
), dim_customer AS (
  SELECT sk, customer_id, full_name, city, country_code FROM c0 WHERE customer_id NOT IN (SELECT customer_id FROM cu)
  UNION ALL
  SELECT c0.sk, cu.* FROM cu JOIN c0 USING (customer_id)
  UNION ALL
  SELECT (SELECT count(*) FROM c0) + row_number() OVER (ORDER BY customer_id), * FROM cu WHERE customer_id NOT IN (SELECT customer_id FROM c0)
), p0 AS (
  SELECT row_number() OVER (ORDER BY product_id) AS sk, product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price FROM products
), pu AS (
  SELECT product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price FROM product_updates WHERE batch_no = 1
), merged AS (
  SELECT * FROM p0 WHERE product_id NOT IN (SELECT product_id FROM pu)
  UNION ALL
  SELECT p0.sk, pu.* FROM pu JOIN p0 USING (product_id)
  UNION ALL
  SELECT (SELECT count(*) FROM p0) + row_number() OVER (ORDER BY product_id), * FROM pu WHERE product_id NOT IN (SELECT product_id FROM p0)
), dim_product AS (
  SELECT m.*, substr(c.category_name, 1, 100) AS category_name FROM merged m LEFT JOIN categories c USING (category_id)
), orders AS (
  SELECT order_id, customer_id, order_date FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM later_order_headers WHERE batch_no = 1)
  UNION ALL
  SELECT order_id, customer_id, order_date FROM later_order_headers WHERE batch_no = 1
), items AS (
  SELECT order_id, product_id, quantity, unit_price FROM order_items
  UNION ALL
  SELECT order_id, product_id, quantity, unit_price FROM later_order_items WHERE batch_no = 1
), fact AS (
  SELECT c.sk AS customer_sk, p.sk AS product_sk, CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) AS line_total
  FROM items i JOIN orders o USING (order_id) JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
  WHERE CAST(date_trunc('second', o.order_date + INTERVAL 500 MILLISECOND) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
)
SELECT 'customer' AS dimension, CAST(sk AS INTEGER) AS surrogate_key, customer_id AS business_id, full_name AS name, city, country_code,
       CAST(NULL AS VARCHAR) AS category_name, CAST(NULL AS DECIMAL(12,2)) AS unit_price,
       count(customer_sk) AS lines, CAST(coalesce(sum(line_total), 0) AS DECIMAL(24,2)) AS revenue
FROM dim_customer LEFT JOIN fact ON customer_sk = sk GROUP BY ALL
UNION ALL
SELECT 'product', CAST(sk AS INTEGER), product_id, product_name, NULL, NULL, category_name, unit_price,
       count(product_sk), CAST(coalesce(sum(line_total), 0) AS DECIMAL(24,2))
FROM dim_product LEFT JOIN fact ON product_sk = sk GROUP BY ALL
