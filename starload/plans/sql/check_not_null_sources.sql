-- One row per source row and required column that is null.
-- DuckDB, over views named after the landed tables.
SELECT 'categories' AS table_name, 'category_id' AS column_name, CAST(category_id AS BIGINT) AS row_id FROM categories WHERE category_id IS NULL
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, CAST(category_id AS BIGINT) AS row_id FROM categories WHERE category_name IS NULL
UNION ALL
SELECT 'categories' AS table_name, 'created_at' AS column_name, CAST(category_id AS BIGINT) AS row_id FROM categories WHERE created_at IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE category_id IS NULL
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE unit_price IS NULL
UNION ALL
SELECT 'products' AS table_name, 'is_active' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE is_active IS NULL
UNION ALL
SELECT 'products' AS table_name, 'created_at' AS column_name, CAST(product_id AS BIGINT) AS row_id FROM products WHERE created_at IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS row_id FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'full_name' AS column_name, CAST(customer_id AS BIGINT) AS row_id FROM customers WHERE full_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'country_code' AS column_name, CAST(customer_id AS BIGINT) AS row_id FROM customers WHERE country_code IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, CAST(customer_id AS BIGINT) AS row_id FROM customers WHERE created_at IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(order_id AS BIGINT) AS row_id FROM order_headers WHERE order_id IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(order_id AS BIGINT) AS row_id FROM order_headers WHERE customer_id IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, 'order_date' AS column_name, CAST(order_id AS BIGINT) AS row_id FROM order_headers WHERE order_date IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, 'status' AS column_name, CAST(order_id AS BIGINT) AS row_id FROM order_headers WHERE status IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(order_item_id AS BIGINT) AS row_id FROM order_items WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(order_item_id AS BIGINT) AS row_id FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(order_item_id AS BIGINT) AS row_id FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(order_item_id AS BIGINT) AS row_id FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(order_item_id AS BIGINT) AS row_id FROM order_items WHERE unit_price IS NULL
