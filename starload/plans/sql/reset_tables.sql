-- Every reset table with its column count and no rows.
-- DuckDB, over views named after the landed tables.
SELECT 'stg.categories' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE categories)) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'stg.products' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE products)) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'stg.customers' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE customers)) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'stg.order_headers' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE order_headers)) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'stg.order_items' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE order_items)) AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'dw.dim_date', 8, 0
UNION ALL SELECT 'dw.dim_customer', 5, 0
UNION ALL SELECT 'dw.dim_product', 5, 0
UNION ALL SELECT 'dw.fact_sales', 8, 0
UNION ALL SELECT 'dw.etl_log', 7, 0
UNION ALL SELECT 'etl.copy_config', CAST((SELECT count(*) FROM (DESCRIBE copy_config)) AS INTEGER), 0
