-- Every row and column of order_items.
-- DuckDB, over views named after the landed tables.
SELECT * FROM order_items
