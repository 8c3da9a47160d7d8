-- The run log rebuilt from every start and end call in call-time order.
-- DuckDB, over views named after the landed tables.
WITH c AS (
  SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS pos FROM log_calls WHERE call_kind IN ('start', 'end')
), s AS (SELECT * FROM c WHERE call_kind = 'start'),
e AS (SELECT * FROM c WHERE call_kind = 'end'),
settled AS (
  SELECT s.pos, s.run_id, s.pipeline_name, s.called_at,
         (SELECT min(e.pos) FROM e WHERE e.run_id = s.run_id AND e.pos > s.pos AND e.status IS DISTINCT FROM 'STARTED') AS close_pos,
         (SELECT max(e.pos) FROM e WHERE e.run_id = s.run_id AND e.pos > s.pos) AS last_pos
  FROM s
)
SELECT row_number() OVER (ORDER BY st.pos) AS log_id, st.run_id, st.pipeline_name, date_trunc('second', st.called_at + INTERVAL 500 MILLISECOND) AS started_at,
       date_trunc('second', e.called_at + INTERVAL 500 MILLISECOND) AS finished_at, coalesce(e.status, CASE WHEN e.pos IS NULL THEN 'STARTED' END) AS status, CAST(e.rows_copied AS BIGINT) AS rows_copied
FROM settled st LEFT JOIN e ON e.pos = coalesce(st.close_pos, st.last_pos)
