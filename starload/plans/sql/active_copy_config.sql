-- Active copy configuration in start order.
-- DuckDB, over views named after the landed tables.
SELECT CAST(row_number() OVER (ORDER BY load_order, config_id) AS INTEGER) AS position, * FROM copy_config WHERE is_active
