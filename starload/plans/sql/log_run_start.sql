-- The run log plus one STARTED row per start call, numbered on from the largest log_id.
-- DuckDB, over views named after the landed tables.
SELECT * FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM run_log) + row_number() OVER (ORDER BY called_at, call_id) AS log_id,
       run_id, pipeline_name, date_trunc('second', called_at + INTERVAL 500 MILLISECOND) AS started_at, CAST(NULL AS TIMESTAMP) AS finished_at, 'STARTED' AS status, CAST(NULL AS BIGINT) AS rows_copied
FROM log_calls WHERE call_kind = 'start'
