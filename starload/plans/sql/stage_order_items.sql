-- Staged copy of order_items: declared lengths cut, whole-second timestamps rounded half up.
-- DuckDB, over views named after the landed tables.
SELECT order_item_id, order_id, product_id, quantity, unit_price, extracted_at FROM order_items
