-- corrupt_bank_lines: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, batch_id, CASE WHEN regexp_replace(coalesce(payload, ''), '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '' THEN 'empty' ELSE 'invalid' END AS reason,
       CAST(length(payload) AS INTEGER) AS payload_chars
FROM bank_lines WHERE NOT coalesce(json_valid(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false)
