-- Violation counts per table, check and column for every source check, zeros included.
-- DuckDB, over views named after the landed tables.
SELECT 'categories' AS table_name, 'not_null' AS check_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM categories
UNION ALL SELECT 'categories', 'not_null', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM categories
UNION ALL SELECT 'categories', 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM categories
UNION ALL SELECT 'products', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'is_active', count(*) FILTER (WHERE is_active IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM products
UNION ALL SELECT 'customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM customers
UNION ALL SELECT 'order_headers', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'not_null', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', 'not_null', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_items
UNION ALL SELECT t, 'primary_key', k, count(*) - 1 FROM (
  SELECT 'categories' AS t, 'category_id' AS k FROM categories GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
  UNION ALL SELECT 'products', 'product_id' FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
  UNION ALL SELECT 'customers', 'customer_id' FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
  UNION ALL SELECT 'order_headers', 'order_id' FROM order_headers GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
  UNION ALL SELECT 'order_items', 'order_item_id' FROM order_items GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
  UNION ALL SELECT 'copy_config', 'config_id' FROM copy_config GROUP BY config_id HAVING count(*) > 1 OR config_id IS NULL
  UNION ALL SELECT 'run_log', 'log_id' FROM run_log GROUP BY log_id HAVING count(*) > 1 OR log_id IS NULL
  UNION ALL SELECT * FROM (VALUES ('categories', 'category_id'), ('products', 'product_id'), ('customers', 'customer_id'),
    ('order_headers', 'order_id'), ('order_items', 'order_item_id'), ('copy_config', 'config_id'), ('run_log', 'log_id')) v(t, k)
) GROUP BY t, k
UNION ALL SELECT 'products', 'foreign_key', 'category_id', count(*) FROM products x WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
UNION ALL SELECT 'order_headers', 'foreign_key', 'customer_id', count(*) FROM order_headers x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', count(*) FROM order_items x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id)
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', count(*) FROM order_items x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL SELECT 'order_headers', 'allowed_values', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')) FROM order_headers
UNION ALL SELECT 'order_items', 'positive', 'quantity', count(*) FILTER (WHERE quantity <= 0) FROM order_items
UNION ALL SELECT 'categories', 'length', 'category_name', count(*) FILTER (WHERE length(category_name) > 100) FROM categories
UNION ALL SELECT 'products', 'length', 'product_name', count(*) FILTER (WHERE length(product_name) > 200) FROM products
UNION ALL SELECT 'customers', 'length', 'full_name', count(*) FILTER (WHERE length(full_name) > 200) FROM customers
UNION ALL SELECT 'customers', 'length', 'email', count(*) FILTER (WHERE length(email) > 200) FROM customers
UNION ALL SELECT 'customers', 'length', 'city', count(*) FILTER (WHERE length(city) > 100) FROM customers
UNION ALL SELECT 'customers', 'length', 'country_code', count(*) FILTER (WHERE length(country_code) > 2) FROM customers
UNION ALL SELECT 'order_headers', 'length', 'status', count(*) FILTER (WHERE length(status) > 20) FROM order_headers
UNION ALL SELECT 'order_items', 'overflow', 'line_total', count(*) FILTER (WHERE abs(CAST(quantity AS DECIMAL(38,2)) * unit_price) >= 1000000000000) FROM order_items
