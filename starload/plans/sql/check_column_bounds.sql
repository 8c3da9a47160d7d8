-- Values longer than their declared length, and line totals overflowing decimal(14,2).
-- DuckDB, over views named after the landed tables.
SELECT 'categories' AS table_name, 'category_name' AS column_name, CAST(category_id AS BIGINT) AS row_id, CAST(length(category_name) AS INTEGER) AS length FROM categories WHERE length(category_name) > 100
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(length(product_name) AS INTEGER) AS length FROM products WHERE length(product_name) > 200
UNION ALL
SELECT 'customers' AS table_name, 'full_name' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(length(full_name) AS INTEGER) AS length FROM customers WHERE length(full_name) > 200
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(length(email) AS INTEGER) AS length FROM customers WHERE length(email) > 200
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(length(city) AS INTEGER) AS length FROM customers WHERE length(city) > 100
UNION ALL
SELECT 'customers' AS table_name, 'country_code' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(length(country_code) AS INTEGER) AS length FROM customers WHERE length(country_code) > 2
UNION ALL
SELECT 'order_headers' AS table_name, 'status' AS column_name, CAST(order_id AS BIGINT) AS row_id, CAST(length(status) AS INTEGER) AS length FROM order_headers WHERE length(status) > 20
UNION ALL
SELECT 'order_items', 'line_total', CAST(order_item_id AS BIGINT), CAST(NULL AS INTEGER) FROM order_items WHERE abs(CAST(quantity AS DECIMAL(38,2)) * unit_price) >= 1000000000000
