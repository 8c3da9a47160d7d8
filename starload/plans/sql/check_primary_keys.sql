-- Declared key values that are null or on more than one row.
-- DuckDB, over views named after the landed tables.
SELECT 'categories' AS table_name, CAST(category_id AS BIGINT) AS key_value, count(*) AS occurrences FROM categories GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS occurrences FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS occurrences FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS occurrences FROM order_headers GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS key_value, count(*) AS occurrences FROM order_items GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
UNION ALL
SELECT 'copy_config' AS table_name, CAST(config_id AS BIGINT) AS key_value, count(*) AS occurrences FROM copy_config GROUP BY config_id HAVING count(*) > 1 OR config_id IS NULL
UNION ALL
SELECT 'run_log' AS table_name, CAST(log_id AS BIGINT) AS key_value, count(*) AS occurrences FROM run_log GROUP BY log_id HAVING count(*) > 1 OR log_id IS NULL
