-- Rows, distinct runs and rows copied per pipeline and status.
-- DuckDB, over views named after the landed tables.
SELECT pipeline_name, status, count(*) AS log_rows, count(DISTINCT run_id) AS runs, CAST(sum(rows_copied) AS BIGINT) AS rows_copied FROM run_log GROUP BY ALL
