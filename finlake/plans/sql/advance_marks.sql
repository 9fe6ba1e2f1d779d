-- advance_marks: reference result in DuckDB SQL over the landed tables.
WITH mx AS (
  SELECT 'gl_entries' AS source_id, max(CAST(CAST(posting_date AS TIMESTAMP) AS TIMESTAMPTZ)) AS m FROM gl_entries
  UNION ALL SELECT 'ap_invoices', max(CAST(CAST(CASE WHEN regexp_matches(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS DATE) END AS TIMESTAMP) AS TIMESTAMPTZ)) FROM ap_invoices
  UNION ALL SELECT 'ar_invoices', max(CAST(CAST(invoice_date AS TIMESTAMP) AS TIMESTAMPTZ)) FROM ar_invoices
  UNION ALL SELECT 'cash_receipts', max(CAST(CAST(receipt_date AS TIMESTAMP) AS TIMESTAMPTZ)) FROM cash_receipts
  UNION ALL SELECT 'bank_lines', max(landed_at) FROM bank_lines),
cur AS (SELECT source_id, last_loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY updated_at DESC NULLS LAST, last_loaded_at DESC NULLS LAST) AS rn FROM file_sources) WHERE rn = 1)
SELECT mx.source_id, cur.last_loaded_at AS old_mark,
       CASE WHEN cur.last_loaded_at IS NULL THEN mx.m WHEN mx.m IS NULL THEN cur.last_loaded_at ELSE greatest(cur.last_loaded_at, mx.m) END AS new_mark,
       TIMESTAMPTZ '2024-03-31 00:00:00+00' AS updated_at
FROM mx LEFT JOIN cur ON mx.source_id = cur.source_id
