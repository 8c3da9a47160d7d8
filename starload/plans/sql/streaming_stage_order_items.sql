-- The staging table after the whole stream: every order line once, repeats kept.
-- DuckDB, over views named after the landed tables.
SELECT * FROM order_items
