-- bank_schema_drift: reference result in DuckDB SQL over the landed tables.
WITH bl AS (SELECT batch_id, regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS p FROM bank_lines WHERE coalesce(json_valid(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false)),
kv AS (SELECT batch_id, p, unnest(json_keys(p)) AS field_name FROM bl),
typed AS (SELECT batch_id, field_name,
                 CASE json_type(p, '$."' || field_name || '"')
                      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t
          FROM kv)
SELECT field_name, min(batch_id) AS first_batch, max(batch_id) AS last_batch, CAST(count(*) AS BIGINT) AS lines,
       list_sort(list_distinct(list(t))) AS json_types
FROM typed GROUP BY field_name
