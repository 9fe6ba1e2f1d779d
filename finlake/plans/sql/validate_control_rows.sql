-- validate_control_rows: reference result in DuckDB SQL over the landed tables.
WITH r AS (SELECT *, count(*) OVER (PARTITION BY source_id) AS n_id FROM file_sources),
p AS (
  SELECT source_id, 'missing_field' AS problem FROM r WHERE (source_id IS NULL OR regexp_replace(source_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (source_path IS NULL OR regexp_replace(source_path, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (file_format IS NULL OR regexp_replace(file_format, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (target_table IS NULL OR regexp_replace(target_table, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (load_type IS NULL OR regexp_replace(load_type, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '')
  UNION ALL SELECT source_id, 'unknown_format' FROM r WHERE lower(file_format) NOT IN ('csv', 'parquet', 'json', 'delta')
  UNION ALL SELECT source_id, 'unknown_load_type' FROM r WHERE load_type NOT IN ('full', 'incremental')
  UNION ALL SELECT source_id, 'incremental_without_watermark' FROM r WHERE load_type = 'incremental' AND (watermark_column IS NULL OR regexp_replace(watermark_column, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '')
  UNION ALL SELECT source_id, 'bad_rules' FROM r WHERE NOT (dq_rules IS NULL OR regexp_replace(dq_rules, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') AND NOT coalesce(json_valid(regexp_replace(dq_rules, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(dq_rules, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(dq_rules, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(dq_rules, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false)
  UNION ALL SELECT source_id, 'duplicate_id' FROM r WHERE n_id > 1)
SELECT source_id, problem, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY source_id, problem
