-- amount_outliers_by_account: reference result in DuckDB SQL over the landed tables.
WITH cur AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM gl_entries WHERE journal_id IS NOT NULL) WHERE rn = 1),
silver AS (
  SELECT * FROM (
    SELECT journal_id, line_no, NULLIF(regexp_replace(entity_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS entity_code, NULLIF(regexp_replace(account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS account_code,
           NULLIF(regexp_replace(cost_center, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS cost_center, amount, NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, posting_date,
           NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description, source_file, landed_at, batch_id
    FROM cur)
  WHERE account_code IN (SELECT account_code FROM chart_of_accounts)
    AND amount IS NOT NULL AND amount BETWEEN -9999999 AND 9999999 AND posting_date IS NOT NULL),
st AS (SELECT account_code, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM silver GROUP BY account_code),
z AS (SELECT s.journal_id, s.line_no, s.account_code, s.amount, (CAST(s.amount AS DOUBLE) - st.mu) / st.sd AS z
      FROM silver s JOIN st ON s.account_code = st.account_code WHERE st.n >= 30 AND st.sd > 0)
SELECT * FROM z WHERE abs(z) > 4
