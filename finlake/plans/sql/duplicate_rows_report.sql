-- duplicate_rows_report: reference result in DuckDB SQL over the landed tables.
SELECT 'gl_entries' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS c FROM gl_entries GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
UNION ALL
SELECT 'ap_invoices' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS c FROM ap_invoices GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
UNION ALL
SELECT 'vendor_master' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS c FROM vendor_master GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
UNION ALL
SELECT 'ar_invoices' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS c FROM ar_invoices GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
UNION ALL
SELECT 'cash_receipts' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS c FROM cash_receipts GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
UNION ALL
SELECT 'bank_lines' AS table_name, source_file, landed_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT source_file, payload, landed_at, batch_id, count(*) AS c FROM bank_lines GROUP BY ALL) GROUP BY source_file, landed_at HAVING sum(c) > count(*)
