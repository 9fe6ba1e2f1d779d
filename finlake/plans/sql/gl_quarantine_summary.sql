-- gl_quarantine_summary: reference result in DuckDB SQL over the landed tables.
WITH cur AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM gl_entries WHERE journal_id IS NOT NULL) WHERE rn = 1),
cl AS (
  SELECT journal_id, line_no, NULLIF(regexp_replace(entity_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS entity_code, NULLIF(regexp_replace(account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS account_code, amount, posting_date
  FROM cur),
r AS (
  SELECT entity_code, 'account_missing' AS rule, amount, posting_date FROM cl WHERE account_code IS NULL
  UNION ALL SELECT entity_code, 'account_unknown' AS rule, amount, posting_date FROM cl WHERE account_code IS NOT NULL AND account_code NOT IN (SELECT account_code FROM chart_of_accounts)
  UNION ALL SELECT entity_code, 'amount_missing' AS rule, amount, posting_date FROM cl WHERE amount IS NULL
  UNION ALL SELECT entity_code, 'amount_out_of_range' AS rule, amount, posting_date FROM cl WHERE amount < -9999999 OR amount > 9999999
  UNION ALL SELECT entity_code, 'posting_date_missing' AS rule, amount, posting_date FROM cl WHERE posting_date IS NULL)
SELECT entity_code, rule, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
       min(posting_date) AS first_posting, max(posting_date) AS last_posting
FROM r GROUP BY entity_code, rule
