-- Sales after the fourth later batch, with customer and product as they were when the order was placed.
-- DuckDB, over views named after the landed tables.
WITH orders AS (
  SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS at FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM later_order_headers)
  UNION ALL
  SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) FROM later_order_headers
), items AS (
  SELECT row_number() OVER () AS line, * FROM (
    SELECT order_id, product_id, quantity, unit_price FROM order_items
    UNION ALL
    SELECT order_id, product_id, quantity, unit_price FROM later_order_items
  )
), buyers AS (
  SELECT customer_id, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, 0 AS batch_no, TIMESTAMP '1900-01-01' AS extracted_at FROM customers
  UNION ALL
  SELECT customer_id, substr(city, 1, 100), rpad(country_code, 2, ' '), batch_no, extracted_at FROM customer_updates
), goods AS (
  SELECT p.*, substr(c.category_name, 1, 100) AS category_name FROM (
    SELECT product_id, category_id, unit_price AS list_price, 0 AS batch_no, TIMESTAMP '1900-01-01' AS extracted_at FROM products
    UNION ALL
    SELECT product_id, category_id, unit_price, batch_no, extracted_at FROM product_updates
  ) p LEFT JOIN categories c USING (category_id)
), heads AS (
  SELECT o.*, b.city, b.country_code FROM orders o JOIN buyers b USING (customer_id)
  WHERE CAST(o.at AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY b.extracted_at <= o.at DESC, CASE WHEN b.extracted_at <= o.at THEN -b.batch_no ELSE b.batch_no END) = 1
)
SELECT CAST(strftime(h.at, '%Y%m%d') AS INTEGER) AS date_sk, order_id, customer_id, city, country_code, product_id, category_name, list_price,
       quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(14,2)) AS line_total
FROM items i JOIN heads h USING (order_id) JOIN goods g USING (product_id)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY g.extracted_at <= h.at DESC, CASE WHEN g.extracted_at <= h.at THEN -g.batch_no ELSE g.batch_no END) = 1
