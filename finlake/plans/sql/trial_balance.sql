-- trial_balance: reference result in DuckDB SQL over the landed tables.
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
monthly AS (
  SELECT entity_code, account_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS debit,
         CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS credit
  FROM silver GROUP BY entity_code, account_code, month),
last AS (SELECT max(CAST(date_trunc('month', posting_date) AS DATE)) AS lm FROM silver),
pairs AS (SELECT entity_code, account_code, min(month) AS fm FROM monthly GROUP BY entity_code, account_code),
grid AS (SELECT entity_code, account_code, CAST(unnest(generate_series(CAST(fm AS TIMESTAMP), CAST(lm AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM pairs, last),
filled AS (
  SELECT g.entity_code, g.account_code, g.month, coalesce(m.debit, 0) AS debit, coalesce(m.credit, 0) AS credit,
         coalesce(m.debit, 0) - coalesce(m.credit, 0) AS net
  FROM grid g LEFT JOIN monthly m ON g.entity_code = m.entity_code AND g.account_code = m.account_code AND g.month = m.month),
bal AS (SELECT *, coalesce(sum(net) OVER (PARTITION BY entity_code, account_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening FROM filled)
SELECT b.entity_code, b.account_code, c.account_type, c.normal_balance, b.month, CAST(b.opening AS DECIMAL(28,2)) AS opening,
       CAST(b.debit AS DECIMAL(28,2)) AS debit, CAST(b.credit AS DECIMAL(28,2)) AS credit, CAST(b.opening + b.debit - b.credit AS DECIMAL(28,2)) AS closing
FROM bal b LEFT JOIN chart_of_accounts c ON b.account_code = c.account_code
