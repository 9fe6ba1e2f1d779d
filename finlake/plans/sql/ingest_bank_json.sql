-- ingest_bank_json: reference result in DuckDB SQL over the landed tables.
WITH bl AS (SELECT *, regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS p FROM bank_lines WHERE coalesce(json_valid(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false))
SELECT json_extract_string(p, '$.txn_id') AS txn_id, json_extract_string(p, '$.account') AS account,
       CASE WHEN regexp_matches(json_extract_string(p, '$.booked'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(json_extract_string(p, '$.booked') AS DATE) END AS booked,
       TRY_CAST(json_extract_string(p, '$.amount') AS DECIMAL(18,2)) AS amount,
       json_extract_string(p, '$.currency') AS currency, json_extract_string(p, '$.ref') AS ref,
       json_extract_string(p, '$.counterparty.name') AS counterparty_name,
       json_extract_string(p, '$.counterparty.id') AS counterparty_id, json_extract_string(p, '$.memo') AS memo,
       CAST(json_extract(p, '$.tags') AS VARCHAR[]) AS tags, json_extract_string(p, '$.category') AS category,
       source_file AS _source_file, line_no AS _line_no, batch_id AS _load_id
FROM bl
