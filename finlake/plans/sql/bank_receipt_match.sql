-- bank_receipt_match: reference result in DuckDB SQL over the landed tables.
WITH bl AS (SELECT *, regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS p FROM bank_lines WHERE coalesce(json_valid(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false)),
bt AS (
  SELECT json_extract_string(p, '$.txn_id') AS txn_id, json_extract_string(p, '$.account') AS account,
         CASE WHEN regexp_matches(json_extract_string(p, '$.booked'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string(p, '$.booked') AS DATE) END AS booked,
         TRY_CAST(json_extract_string(p, '$.amount') AS DECIMAL(18,2)) AS amount,
         json_extract_string(p, '$.ref') AS ref, json_extract_string(p, '$.counterparty.name') AS counterparty_name,
         source_file, line_no, batch_id
  FROM bl),
ut AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, source_file, line_no) AS rn FROM bt WHERE txn_id IS NOT NULL) WHERE rn = 1),
cr AS (SELECT * FROM ut WHERE amount > 0),
pick AS (SELECT ref, txn_id, amount FROM (SELECT *, row_number() OVER (PARTITION BY ref ORDER BY txn_id) AS rn FROM cr WHERE ref IS NOT NULL) WHERE rn = 1),
rc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id) AS rn FROM cash_receipts) WHERE rn = 1),
m AS (SELECT r.receipt_id, p.txn_id, r.amount AS receipt_amount, p.amount AS bank_amount FROM rc r LEFT JOIN pick p ON r.bank_ref = p.ref)
SELECT receipt_id, txn_id,
       CASE WHEN txn_id IS NULL THEN 'no_bank_line' WHEN receipt_amount IS NULL OR receipt_amount <> bank_amount THEN 'amount_mismatch' ELSE 'matched' END AS status,
       receipt_amount, bank_amount FROM m
UNION ALL
SELECT CAST(NULL AS BIGINT), txn_id, 'no_receipt', CAST(NULL AS DECIMAL(18,2)), amount FROM cr
WHERE txn_id NOT IN (SELECT txn_id FROM m WHERE txn_id IS NOT NULL)
