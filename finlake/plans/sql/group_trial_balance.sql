-- Balance of every account and month in US dollars, each line at the rate of its posting date.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY journal_id, line_no ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST,
    description DESC NULLS LAST, entity_code DESC NULLS LAST, account_code DESC NULLS LAST, cost_center DESC NULLS LAST,
    currency DESC NULLS LAST, posting_date DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS version
  FROM gl_entries WHERE journal_id IS NOT NULL),
lines AS (
  SELECT trim(r.account_code) AS account, nullif(trim(entity_code), '') AS entity, upper(nullif(trim(currency), '')) AS currency,
         lower(account_type) AS type, posting_date, CAST(date_trunc('month', posting_date) AS DATE) AS month, amount
  FROM ranked r JOIN (SELECT DISTINCT account_code, account_type FROM chart_of_accounts) c ON trim(r.account_code) = c.account_code
  WHERE version = 1 AND amount BETWEEN -9999999 AND 9999999 AND posting_date IS NOT NULL),
rates AS (
  SELECT upper(trim(from_currency)) AS f, upper(trim(to_currency)) AS t, rate_date,
         first(rate ORDER BY published_at DESC NULLS LAST, rate DESC) AS rate
  FROM fx_rates WHERE rate > 0 GROUP BY ALL),
translated AS (
  SELECT account, entity, month, CASE WHEN currency = 'USD' THEN amount ELSE round(amount * rate, 2) END AS usd
  FROM lines ASOF LEFT JOIN (SELECT * FROM rates WHERE t = 'USD') r ON lines.currency = r.f AND lines.posting_date >= r.rate_date),
months AS (
  SELECT account, CAST(unnest(range(min(month), (SELECT max(month) FROM lines) + 1, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM lines GROUP BY account)
SELECT m.account, m.month,
       coalesce(sum(usd) FILTER (l.month < m.month), 0),
       coalesce(sum(usd) FILTER (l.month = m.month AND usd > 0), 0),
       coalesce(-sum(usd) FILTER (l.month = m.month AND usd < 0), 0),
       coalesce(sum(usd), 0),
       count(DISTINCT entity) FILTER (l.month = m.month),
       count(*) FILTER (l.month = m.month AND usd IS NULL)
FROM months m JOIN translated l ON l.account = m.account AND l.month <= m.month GROUP BY m.account, m.month
