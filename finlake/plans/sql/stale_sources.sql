-- stale_sources: reference result in DuckDB SQL over the landed tables.
WITH d AS (SELECT DISTINCT source_id, source_path, file_format, delimiter, header, target_table, load_type, watermark_column, last_loaded_at, dq_rules, is_active, created_at, updated_at FROM file_sources),
top AS (SELECT d.* FROM d JOIN (SELECT source_id, max(updated_at) AS mx FROM d GROUP BY source_id) m
        ON d.source_id = m.source_id AND d.updated_at = m.mx),
cur_ctl AS (SELECT * FROM top WHERE source_id IN (SELECT source_id FROM top GROUP BY source_id HAVING count(*) = 1)),
active AS (SELECT * FROM cur_ctl WHERE is_active IS TRUE),
ok AS (SELECT source_id, max(end_time) AS last_success FROM run_events
       WHERE layer = 'bronze' AND status = 'success' AND end_time <= TIMESTAMPTZ '2024-03-31 00:00:00+00' GROUP BY source_id)
SELECT a.source_id, ok.last_success,
       CAST((epoch_us(TIMESTAMPTZ '2024-03-31 00:00:00+00') - epoch_us(ok.last_success)) / 3.6e9 AS DOUBLE) AS hours_since
FROM active a LEFT JOIN ok ON a.source_id = ok.source_id
WHERE ok.last_success IS NULL OR ok.last_success < TIMESTAMPTZ '2024-03-29 22:00:00+00'
