-- The sink after truncate-and-load: exactly the order_headers rows.
-- DuckDB, over views named after the landed tables.
SELECT * FROM order_headers
