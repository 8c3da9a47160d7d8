-- Running violation counts after the whole order-line stream.
-- DuckDB, over views named after the landed tables.
SELECT 'rows' AS check_name, count(*) AS violations FROM order_items
UNION ALL SELECT 'null_key', count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) FROM order_items
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE quantity <= 0) FROM order_items
UNION ALL SELECT 'repeated_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_items GROUP BY order_item_id HAVING count(*) > 1)
