-- dq_report_ap: reference result in DuckDB SQL over the landed tables.
WITH a AS (
  SELECT count(*) FILTER (WHERE invoice_id IS NULL) AS n1, count(*) FILTER (WHERE vendor_id IS NULL) AS n2,
         count(*) FILTER (WHERE amount IS NULL) AS n3, count(*) AS n4,
         count(*) FILTER (WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL)) AS n5
  FROM ap_invoices),
c AS (
  SELECT 1 AS check_seq, 'null_check:invoice_id' AS check_name, n1 = 0 AS passed, n1 AS observed, n1 || ' nulls in ''invoice_id''' AS detail FROM a
  UNION ALL SELECT 2, 'null_check:vendor_id', n2 = 0, n2, n2 || ' nulls in ''vendor_id''' FROM a
  UNION ALL SELECT 3, 'null_check:amount', n3 = 0, n3, n3 || ' nulls in ''amount''' FROM a
  UNION ALL SELECT 4, 'min_row_count', n4 >= 50, n4, n4 || ' rows found, minimum: 50' FROM a
  UNION ALL SELECT 5, 'referential_check:vendor_id', n5 = 0, n5, n5 || ' orphans in ''vendor_id''' FROM a)
SELECT CAST(check_seq AS INTEGER) AS check_seq, check_name, passed, CAST(observed AS BIGINT) AS observed, detail FROM c
UNION ALL SELECT 6, 'overall', bool_and(passed), CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), NULL FROM c
