-- Income statement of each month and balance sheet at its end, per entity.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST,
    description DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST,
    currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS version
  FROM gl_entries WHERE journal_id IS NOT NULL),
lines AS (
  SELECT nullif(trim(r.entity_code), '') AS entity, CAST(date_trunc('month', posting_date) AS DATE) AS month, lower(account_type) AS type, amount
  FROM ranked r JOIN (SELECT DISTINCT account_code, account_type FROM chart_of_accounts) c ON trim(r.account_code) = c.account_code
  WHERE version = 1 AND amount BETWEEN -9999999 AND 9999999 AND posting_date IS NOT NULL),
months AS (
  SELECT entity, CAST(unnest(range(min(month), (SELECT max(month) FROM lines) + 1, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM lines GROUP BY entity),
sums AS (
  SELECT m.entity, m.month,
         coalesce(-sum(amount) FILTER (type = 'revenue' AND l.month = m.month), 0) AS revenue,
         coalesce(sum(amount) FILTER (type = 'expense' AND l.month = m.month), 0) AS expense,
         coalesce(sum(amount) FILTER (type = 'asset'), 0) AS assets,
         coalesce(-sum(amount) FILTER (type = 'liability'), 0) AS liabilities,
         coalesce(-sum(amount) FILTER (type = 'equity'), 0) AS equity,
         coalesce(-sum(amount) FILTER (type IN ('revenue', 'expense')), 0) AS retained
  FROM months m JOIN lines l ON l.entity IS NOT DISTINCT FROM m.entity AND l.month <= m.month GROUP BY m.entity, m.month)
SELECT entity, month, revenue, expense, revenue - expense, assets, liabilities, equity, retained,
       assets - liabilities - equity - retained
FROM sums
