-- dedupe_gl_lines: reference result in DuckDB SQL over the landed tables.
WITH cur AS (
  SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST, journal_id DESC NULLS LAST, line_no DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST, currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM gl_entries WHERE journal_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM cur
