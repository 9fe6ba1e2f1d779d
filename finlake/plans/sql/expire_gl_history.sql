-- expire_gl_history: reference result in DuckDB SQL over the landed tables.
WITH k AS (
  SELECT g.*, (SELECT min(h.landed_at) FROM gl_entries h WHERE h.journal_id = g.journal_id AND h.line_no = g.line_no AND h.landed_at > g.landed_at) AS sup
  FROM gl_entries g WHERE g.journal_id IS NOT NULL)
SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM k WHERE sup IS NULL OR sup > TIMESTAMPTZ '2024-03-24 00:00:00+00'
UNION ALL SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM gl_entries WHERE journal_id IS NULL
