-- dq_report_gl: reference result in DuckDB SQL over the landed tables.
WITH a AS (
  SELECT count(*) FILTER (WHERE journal_id IS NULL) AS n1, count(*) FILTER (WHERE account_code IS NULL) AS n2, count(*) AS n3,
         count(*) FILTER (WHERE amount < -9999999 OR amount > 9999999) AS n4,
         count(*) FILTER (WHERE account_code IS NOT NULL AND account_code NOT IN (SELECT account_code FROM chart_of_accounts)) AS n5
  FROM gl_entries),
c AS (
  SELECT 1 AS check_seq, 'null_check:journal_id' AS check_name, n1 = 0 AS passed, n1 AS observed, n1 || ' nulls in ''journal_id''' AS detail FROM a
  UNION ALL SELECT 2, 'null_check:account_code', n2 = 0, n2, n2 || ' nulls in ''account_code''' FROM a
  UNION ALL SELECT 3, 'min_row_count', n3 >= 500, n3, n3 || ' rows found, minimum: 500' FROM a
  UNION ALL SELECT 4, 'range_check:amount', n4 = 0, n4, n4 || ' values outside range in ''amount''' FROM a
  UNION ALL SELECT 5, 'referential_check:account_code', n5 = 0, n5, n5 || ' orphans in ''account_code''' FROM a)
SELECT CAST(check_seq AS INTEGER) AS check_seq, check_name, passed, CAST(observed AS BIGINT) AS observed, detail FROM c
UNION ALL SELECT 6, 'overall', bool_and(passed), CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), NULL FROM c
