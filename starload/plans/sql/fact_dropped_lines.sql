-- Staged order lines the fact load drops, with the first reason.
-- DuckDB, over views named after the landed tables.
WITH stg_order_headers AS (
  SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS order_date, substr(status, 1, 20) AS status, extracted_at FROM order_headers
),
stg_customers AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM customers
),
stg_products AS (
  SELECT product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price, is_active, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM products
)
, classified AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
    CASE WHEN o.order_id IS NULL THEN 'no_order'
         WHEN c.customer_id IS NULL THEN 'no_customer'
         WHEN p.product_id IS NULL THEN 'no_product'
         WHEN o.order_date IS NULL OR CAST(o.order_date AS DATE) NOT BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' THEN 'no_date' END AS reason
  FROM order_items i
  LEFT JOIN stg_order_headers o ON i.order_id = o.order_id
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN stg_products p ON i.product_id = p.product_id
)
SELECT order_item_id, order_id, product_id, reason FROM classified WHERE reason IS NOT NULL
