-- Staged copy of order_headers: declared lengths cut, whole-second timestamps rounded half up.
-- DuckDB, over views named after the landed tables.
SELECT order_id, customer_id, date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS order_date, substr(status, 1, 20) AS status, extracted_at FROM order_headers
