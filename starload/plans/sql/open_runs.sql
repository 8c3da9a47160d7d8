-- Run-log rows still exactly STARTED.
-- DuckDB, over views named after the landed tables.
SELECT log_id, run_id, pipeline_name, started_at FROM run_log WHERE status = 'STARTED'
