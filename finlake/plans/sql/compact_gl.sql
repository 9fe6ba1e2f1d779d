-- compact_gl: reference result in DuckDB SQL over the landed tables.
SELECT journal_id, line_no, entity_code, account_code, cost_center, amount, currency, posting_date, description, source_file, landed_at, batch_id FROM gl_entries
