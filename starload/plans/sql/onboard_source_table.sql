-- Staged copy of the later customer extracts: declared lengths cut, whole-second timestamps rounded half up.
-- DuckDB, over views named after the landed tables.
SELECT customer_id, substr(full_name, 1, 200) AS full_name, substr(email, 1, 200) AS email, substr(city, 1, 100) AS city, rpad(country_code, 2, ' ') AS country_code, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at, batch_no, date_trunc('second', extracted_at + INTERVAL 500 MILLISECOND) AS extracted_at FROM customer_updates
