-- The run log after all start calls, then all end calls in call order: only rows still exactly STARTED close.
-- DuckDB, over views named after the landed tables.
WITH started AS (
  SELECT * FROM run_log
  UNION ALL
  SELECT (SELECT coalesce(max(log_id), 0) FROM run_log) + row_number() OVER (ORDER BY called_at, call_id),
         run_id, pipeline_name, date_trunc('second', called_at + INTERVAL 500 MILLISECOND), CAST(NULL AS TIMESTAMP),
         'STARTED', CAST(NULL AS BIGINT)
  FROM log_calls WHERE call_kind = 'start'
), ends AS (
  SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS pos FROM log_calls WHERE call_kind = 'end'
), pick AS (
  SELECT run_id,
         coalesce(min(pos) FILTER (WHERE status IS DISTINCT FROM 'STARTED'), max(pos)) AS pos
  FROM ends GROUP BY run_id
), effect AS (
  SELECT e.* FROM ends e JOIN pick p ON e.pos = p.pos
)
SELECT s.log_id, s.run_id, s.pipeline_name, s.started_at,
  CASE WHEN s.status = 'STARTED' AND e.pos IS NOT NULL THEN date_trunc('second', e.called_at + INTERVAL 500 MILLISECOND) ELSE s.finished_at END AS finished_at,
  CASE WHEN s.status = 'STARTED' AND e.pos IS NOT NULL THEN e.status ELSE s.status END AS status,
  CASE WHEN s.status = 'STARTED' AND e.pos IS NOT NULL THEN CAST(e.rows_copied AS BIGINT) ELSE s.rows_copied END AS rows_copied
FROM started s LEFT JOIN effect e ON s.run_id = e.run_id
