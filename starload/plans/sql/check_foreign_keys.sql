-- Child rows whose non-null reference matches no parent key.
-- DuckDB, over views named after the landed tables.
SELECT 'products.category_id' AS reference, CAST(x.product_id AS BIGINT) AS row_id, CAST(x.category_id AS BIGINT) AS missing_value FROM products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'order_headers.customer_id' AS reference, CAST(x.order_id AS BIGINT) AS row_id, CAST(x.customer_id AS BIGINT) AS missing_value FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_items.order_id' AS reference, CAST(x.order_item_id AS BIGINT) AS row_id, CAST(x.order_id AS BIGINT) AS missing_value FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_items.product_id' AS reference, CAST(x.order_item_id AS BIGINT) AS row_id, CAST(x.product_id AS BIGINT) AS missing_value FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
