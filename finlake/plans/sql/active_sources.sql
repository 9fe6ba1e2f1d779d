-- active_sources: reference result in DuckDB SQL over the landed tables.
WITH d AS (SELECT DISTINCT source_id, source_path, file_format, delimiter, header, target_table, load_type, watermark_column, last_loaded_at, dq_rules, is_active, created_at, updated_at FROM file_sources),
top AS (SELECT d.* FROM d JOIN (SELECT source_id, max(updated_at) AS mx FROM d GROUP BY source_id) m
        ON d.source_id = m.source_id AND d.updated_at = m.mx),
cur_ctl AS (SELECT * FROM top WHERE source_id IN (SELECT source_id FROM top GROUP BY source_id HAVING count(*) = 1)),
active AS (SELECT * FROM cur_ctl WHERE is_active IS TRUE)
SELECT source_id, source_path, file_format, delimiter, header, target_table, load_type, watermark_column, last_loaded_at, dq_rules, is_active, created_at, updated_at FROM active
