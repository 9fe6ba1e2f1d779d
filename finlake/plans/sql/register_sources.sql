-- register_sources: reference result in DuckDB SQL over the landed tables.
WITH v AS (SELECT source_id, source_path, file_format, delimiter, header, target_table, load_type, watermark_column, last_loaded_at, dq_rules, is_active, created_at, updated_at FROM file_sources WHERE NOT ((source_id IS NULL OR regexp_replace(source_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (source_path IS NULL OR regexp_replace(source_path, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (file_format IS NULL OR regexp_replace(file_format, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (target_table IS NULL OR regexp_replace(target_table, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') OR (load_type IS NULL OR regexp_replace(load_type, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = ''))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY updated_at NULLS LAST, created_at NULLS LAST, source_path DESC NULLS LAST, target_table DESC NULLS LAST) AS rn FROM v)
SELECT source_id, source_path, file_format, delimiter,
       CASE WHEN header IS NULL AND lower(file_format) = 'csv' THEN true ELSE header END AS header,
       target_table, load_type, watermark_column, last_loaded_at, dq_rules, coalesce(is_active, true) AS is_active,
       created_at, updated_at
FROM ranked WHERE rn = 1
