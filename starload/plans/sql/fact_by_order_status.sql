-- Fact rows and revenue per staged order status.
-- DuckDB, over views named after the landed tables.
WITH stg_categories AS (
  SELECT category_id, substr(category_name, 1, 100) AS category_name, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM categories
),
stg_products AS (
  SELECT product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price, is_active, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM products
),
stg_customers AS (
  SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM customers
),
stg_order_headers AS (
  SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS order_date, substr(status, 1, 20) AS status, extracted_at FROM order_headers
),
stg_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, extracted_at FROM order_items
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_sk, customer_id, full_name, city, country_code FROM stg_customers
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_sk, p.product_id, p.product_name, c.category_name, p.unit_price FROM stg_products p LEFT JOIN stg_categories c ON p.category_id = c.category_id
),
fact_lines AS (
  SELECT i.order_item_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_sk, dc.customer_sk, dp.product_sk,
         i.order_id, i.quantity, i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(14,2)) AS line_total,
         o.status, dc.country_code, dc.customer_id, dp.product_id, dp.product_name, dp.category_name,
         CAST(year(o.order_date) AS SMALLINT) AS year, CAST(month(o.order_date) AS TINYINT) AS month,
         CAST(isodow(o.order_date) AS TINYINT) AS day_of_week
  FROM stg_order_items i
  JOIN stg_order_headers o ON i.order_id = o.order_id
  JOIN dim_customer dc ON o.customer_id = dc.customer_id
  JOIN dim_product dp ON i.product_id = dp.product_id
  WHERE CAST(o.order_date AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
)
SELECT status, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(24,2)) AS revenue FROM fact_lines GROUP BY ALL
