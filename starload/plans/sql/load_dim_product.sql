-- Product dimension loaded from empty, category names resolved by a left join.
-- DuckDB, over views named after the landed tables.
WITH stg_categories AS (
  SELECT category_id, substr(category_name, 1, 100) AS category_name, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM categories
),
stg_products AS (
  SELECT product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price, is_active, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM products
)
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS INTEGER) AS product_sk, p.product_id, p.product_name, c.category_name, p.unit_price FROM stg_products p LEFT JOIN stg_categories c ON p.category_id = c.category_id
