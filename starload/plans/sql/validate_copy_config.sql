-- Active config rows sharing a sink, or with names unfit for paths or SQL.
-- DuckDB, over views named after the landed tables.
WITH a AS (SELECT * FROM copy_config WHERE is_active)
SELECT config_id, 'shared_sink' AS problem FROM a
WHERE (SELECT count(*) FROM a b WHERE lower(b.sink_schema) = lower(a.sink_schema) AND lower(b.sink_table) = lower(a.sink_table)) > 1
UNION ALL
SELECT config_id, 'bad_name' FROM a
WHERE NOT coalesce(regexp_full_match(source_schema, '[A-Za-z_][A-Za-z0-9_]*') AND regexp_full_match(source_table, '[A-Za-z_][A-Za-z0-9_]*')
              AND regexp_full_match(sink_schema, '[A-Za-z_][A-Za-z0-9_]*') AND regexp_full_match(sink_table, '[A-Za-z_][A-Za-z0-9_]*'), false)
