-- bank_daily_balance: reference result in DuckDB SQL over the landed tables.
WITH bl AS (SELECT *, regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS p FROM bank_lines WHERE coalesce(json_valid(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AND try(json_type(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'))) = 'OBJECT' AND starts_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '{') AND ends_with(regexp_replace(payload, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '}'), false)),
bt AS (
  SELECT json_extract_string(p, '$.txn_id') AS txn_id, json_extract_string(p, '$.account') AS account,
         CASE WHEN regexp_matches(json_extract_string(p, '$.booked'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(json_extract_string(p, '$.booked') AS DATE) END AS booked,
         TRY_CAST(json_extract_string(p, '$.amount') AS DECIMAL(18,2)) AS amount,
         json_extract_string(p, '$.ref') AS ref, json_extract_string(p, '$.counterparty.name') AS counterparty_name,
         source_file, line_no, batch_id
  FROM bl),
ut AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, source_file, line_no) AS rn FROM bt WHERE txn_id IS NOT NULL) WHERE rn = 1),
d AS (SELECT account, booked, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS inflow,
             coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS outflow
      FROM ut WHERE booked IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT account, booked, CAST(inflow AS DECIMAL(28,2)) AS inflow, CAST(outflow AS DECIMAL(28,2)) AS outflow, CAST(inflow + outflow AS DECIMAL(28,2)) AS net,
       CAST(sum(inflow + outflow) OVER (PARTITION BY account ORDER BY booked ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_balance
FROM d
