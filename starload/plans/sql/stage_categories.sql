-- Staged copy of categories: declared lengths cut, whole-second timestamps rounded half up.
-- DuckDB, over views named after the landed tables.
SELECT category_id, substr(category_name, 1, 100) AS category_name, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at FROM categories
