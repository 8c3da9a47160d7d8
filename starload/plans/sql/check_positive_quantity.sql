-- Order lines with a quantity of 0 or less.
-- DuckDB, over views named after the landed tables.
SELECT order_item_id, order_id, quantity FROM order_items WHERE quantity <= 0
