-- Rows per source table.
-- DuckDB, over views named after the landed tables.
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS row_count FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
