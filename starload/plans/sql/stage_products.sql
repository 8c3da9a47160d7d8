-- Staged copy of products: declared lengths cut, whole-second timestamps rounded half up.
-- DuckDB, over views named after the landed tables.
SELECT product_id, substr(product_name, 1, 200) AS product_name, category_id, unit_price, is_active, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM products
