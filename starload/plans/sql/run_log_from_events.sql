-- A run log from the event table: each row starts a run, most end at the fixed clock 2027-01-01.
-- DuckDB, over views named after the landed tables.
WITH ev AS (
  SELECT *, row_number() OVER (ORDER BY event_id, ts, event_type, value, user_id, props) AS call_id FROM events
), first_end AS (
  SELECT event_id, arg_min(CASE WHEN event_type = 'error' THEN 'FAILED' ELSE 'SUCCESS' END, call_id) AS status
  FROM ev WHERE event_id % 10 <> 0 GROUP BY event_id
)
SELECT row_number() OVER (ORDER BY ev.ts, ev.call_id) AS log_id, CAST(ev.event_id AS VARCHAR) AS run_id, 'event_replay' AS pipeline_name,
       date_trunc('second', ev.ts + INTERVAL 500 MILLISECOND) AS started_at,
       CASE WHEN f.event_id IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' END AS finished_at,
       coalesce(f.status, 'STARTED') AS status, CAST(NULL AS BIGINT) AS rows_copied
FROM ev LEFT JOIN first_end f ON ev.event_id = f.event_id
