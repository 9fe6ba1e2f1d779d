-- gl_orphan_accounts: reference result in DuckDB SQL over the landed tables.
WITH o AS (
  SELECT account_code, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
         min(posting_date) AS first_posting, max(posting_date) AS last_posting
  FROM gl_entries WHERE account_code IS NOT NULL AND account_code NOT IN (SELECT account_code FROM chart_of_accounts)
  GROUP BY account_code)
SELECT o.*, c.account_code AS suggested_code
FROM o LEFT JOIN chart_of_accounts c ON c.account_code =
  CASE WHEN regexp_matches(regexp_replace(o.account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '^[0-9]+$') AND length(regexp_replace(o.account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) < 5 THEN lpad(regexp_replace(o.account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), 5, '0') ELSE regexp_replace(o.account_code, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') END
