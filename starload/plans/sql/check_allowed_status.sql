-- Orders whose status is not exactly one of the four allowed values.
-- DuckDB, over views named after the landed tables.
SELECT order_id, status FROM order_headers WHERE status IS NOT NULL AND status NOT IN ('CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
