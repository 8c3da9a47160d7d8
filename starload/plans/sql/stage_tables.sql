-- One row per active copy: the rows copied from its source table.
-- DuckDB, over views named after the landed tables.
WITH n AS (SELECT 'categories' AS t, count(*) AS n FROM categories
UNION ALL SELECT 'products' AS t, count(*) AS n FROM products
UNION ALL SELECT 'customers' AS t, count(*) AS n FROM customers
UNION ALL SELECT 'order_headers' AS t, count(*) AS n FROM order_headers
UNION ALL SELECT 'order_items' AS t, count(*) AS n FROM order_items)
SELECT c.config_id, c.source_table, c.sink_table, n.n AS rows_copied
FROM copy_config c JOIN n ON n.t = c.source_table WHERE c.is_active
