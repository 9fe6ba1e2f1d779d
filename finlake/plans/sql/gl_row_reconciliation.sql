-- Every landed ledger row in exactly one class, per landing.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST,
    description DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST,
    currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS version
  FROM gl_entries),
classed AS (
  SELECT batch_id, amount, CASE
    WHEN journal_id IS NULL THEN 'without_key'
    WHEN version > 1 THEN 'superseded'
    WHEN amount BETWEEN -9999999 AND 9999999 AND posting_date IS NOT NULL
      AND trim(account_code) IN (SELECT account_code FROM chart_of_accounts) THEN 'clean'
    ELSE 'quarantined' END AS class
  FROM ranked)
SELECT batch_id, count(*), count(*) FILTER (class = 'without_key'), count(*) FILTER (class = 'superseded'),
       count(*) FILTER (class = 'quarantined'), count(*) FILTER (class = 'clean'),
       coalesce(sum(amount), 0), coalesce(sum(amount) FILTER (class = 'clean'), 0)
FROM classed GROUP BY batch_id
