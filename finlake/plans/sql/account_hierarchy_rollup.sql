-- account_hierarchy_rollup: reference result in DuckDB SQL over the landed tables.
WITH RECURSIVE anc(account_code, ancestor_code) AS (
  SELECT account_code, account_code FROM chart_of_accounts
  UNION
  SELECT a.account_code, c.parent_code FROM anc a JOIN chart_of_accounts c ON c.account_code = a.ancestor_code WHERE c.parent_code IS NOT NULL),
cur AS (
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
direct AS (SELECT entity_code, account_code, sum(amount) AS direct_net FROM silver GROUP BY entity_code, account_code),
rolled AS (SELECT d.entity_code, a.ancestor_code AS account_code, sum(d.direct_net) AS rolled_net FROM direct d JOIN anc a ON d.account_code = a.account_code GROUP BY d.entity_code, a.ancestor_code),
ents AS (SELECT DISTINCT entity_code FROM silver)
SELECT e.entity_code, c.account_code, c.parent_code, c.level, CAST(coalesce(d.direct_net, 0) AS DECIMAL(28,2)) AS direct_net,
       CAST(coalesce(r.rolled_net, 0) AS DECIMAL(28,2)) AS rolled_net
FROM ents e CROSS JOIN chart_of_accounts c
LEFT JOIN direct d ON d.entity_code = e.entity_code AND d.account_code = c.account_code
LEFT JOIN rolled r ON r.entity_code = e.entity_code AND r.account_code = c.account_code
