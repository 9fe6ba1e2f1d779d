-- restated_periods: reference result in DuckDB SQL over the landed tables.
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
old_gl AS (SELECT * FROM gl_entries WHERE batch_id <= 60),
cur_old AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM old_gl WHERE journal_id IS NOT NULL) WHERE rn = 1),
silver_old AS (
  SELECT * FROM (
    SELECT journal_id, line_no, NULLIF(regexp_replace(entity_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS entity_code, NULLIF(regexp_replace(account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS account_code,
           NULLIF(regexp_replace(cost_center, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS cost_center, amount, NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, posting_date,
           NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description, source_file, landed_at, batch_id
    FROM cur_old)
  WHERE account_code IN (SELECT account_code FROM chart_of_accounts)
    AND amount IS NOT NULL AND amount BETWEEN -9999999 AND 9999999 AND posting_date IS NOT NULL),
n AS (SELECT entity_code, account_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, sum(amount) AS net FROM silver GROUP BY ALL),
o AS (SELECT entity_code, account_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, sum(amount) AS net FROM silver_old GROUP BY ALL),
j AS (SELECT coalesce(n.entity_code, o.entity_code) AS entity_code, coalesce(n.account_code, o.account_code) AS account_code,
             coalesce(n.month, o.month) AS month, coalesce(o.net, 0) AS old_net, coalesce(n.net, 0) AS new_net
      FROM n FULL OUTER JOIN o ON n.entity_code = o.entity_code AND n.account_code = o.account_code AND n.month = o.month)
SELECT entity_code, account_code, month, CAST(old_net AS DECIMAL(28,2)) AS old_net, CAST(new_net AS DECIMAL(28,2)) AS new_net,
       CAST(new_net - old_net AS DECIMAL(28,2)) AS delta FROM j WHERE old_net <> new_net
