-- gl_version_diff: reference result in DuckDB SQL over the landed tables.
WITH a_src AS (SELECT * FROM gl_entries WHERE batch_id <= 59 AND journal_id IS NOT NULL),
a AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM a_src WHERE journal_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM a_src WHERE journal_id IS NULL),
b_src AS (SELECT * FROM gl_entries WHERE batch_id <= 60 AND journal_id IS NOT NULL),
b AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM b_src WHERE journal_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM b_src WHERE journal_id IS NULL)
SELECT * FROM (
  SELECT coalesce(b.journal_id, a.journal_id) AS journal_id, coalesce(b.line_no, a.line_no) AS line_no,
         CASE WHEN a.journal_id IS NULL THEN 'added' WHEN b.journal_id IS NULL THEN 'removed'
              WHEN a.account_code IS DISTINCT FROM b.account_code OR a.cost_center IS DISTINCT FROM b.cost_center OR a.amount IS DISTINCT FROM b.amount OR a.currency IS DISTINCT FROM b.currency OR a.posting_date IS DISTINCT FROM b.posting_date OR a.description IS DISTINCT FROM b.description OR a.entity_code IS DISTINCT FROM b.entity_code THEN 'changed' END AS change,
         a.amount AS old_amount, b.amount AS new_amount
  FROM a FULL OUTER JOIN b ON a.journal_id = b.journal_id AND a.line_no = b.line_no) WHERE change IS NOT NULL
