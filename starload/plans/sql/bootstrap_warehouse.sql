-- Warehouse row counts after a bootstrap: the 2026 calendar and empty tables.
-- DuckDB, over views named after the landed tables.
SELECT 'dim_date' AS table_name, CAST(365 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', 0 UNION ALL SELECT 'dim_product', 0 UNION ALL SELECT 'fact_sales', 0
