-- benford_gl: reference result in DuckDB SQL over the landed tables.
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
dg AS (SELECT entity_code, CAST(left(CAST(CAST(floor(abs(amount)) AS BIGINT) AS VARCHAR), 1) AS INTEGER) AS digit FROM silver WHERE abs(amount) >= 1),
cnt AS (SELECT entity_code, digit, count(*) AS n FROM dg GROUP BY entity_code, digit),
tot AS (SELECT entity_code, count(*) AS t FROM dg GROUP BY entity_code),
grid AS (SELECT entity_code, t, CAST(unnest(range(1, 10)) AS INTEGER) AS digit FROM tot)
SELECT g.entity_code, g.digit, CAST(coalesce(c.n, 0) AS BIGINT) AS lines, coalesce(c.n, 0) / g.t AS share,
       log10(1 + 1.0 / g.digit) AS expected, coalesce(c.n, 0) / g.t - log10(1 + 1.0 / g.digit) AS deviation
FROM grid g LEFT JOIN cnt c ON g.entity_code = c.entity_code AND g.digit = c.digit
