-- The run log, newest entry first.
-- DuckDB, over views named after the landed tables.
SELECT row_number() OVER (ORDER BY log_id DESC) AS position, * FROM run_log
