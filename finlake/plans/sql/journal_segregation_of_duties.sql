-- Self-approved journals, and journals posted by users without rights to the entity.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST,
    description DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST,
    currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS version
  FROM gl_entries WHERE journal_id IS NOT NULL),
totals AS (
  SELECT journal_id, entity_code, count(*) AS lines, coalesce(sum(amount) FILTER (amount > 0), 0) AS debit_total
  FROM ranked WHERE version = 1 GROUP BY ALL),
approvals AS (
  SELECT DISTINCT journal_id, nullif(upper(trim(prepared_by)), '') AS prepared, nullif(upper(trim(approved_by)), '') AS approved,
         nullif(upper(trim(posted_by)), '') AS posted
  FROM journal_approvals)
SELECT DISTINCT journal_id, entity_code, 'self_approved', approved, lines, debit_total
FROM totals JOIN approvals USING (journal_id) WHERE prepared = approved
UNION ALL
SELECT DISTINCT journal_id, entity_code, 'outside_entity', posted, lines, debit_total
FROM totals JOIN approvals USING (journal_id)
WHERE posted IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ledger_users u WHERE upper(trim(u.user_id)) = posted AND list_contains(u.entity_codes, totals.entity_code))
