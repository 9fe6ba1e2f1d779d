-- Foreign-currency balances of asset and liability accounts at the rates booked and at the month's last rate.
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
foreign_lines AS (
  SELECT l.entity, account, l.currency, upper(trim(base_currency)) AS base, month, amount, round(amount * rate, 2) AS booked
  FROM (SELECT lines.*, upper(trim(base_currency)) AS base_currency FROM lines JOIN entities ON entity = entities.entity_code
        WHERE type IN ('asset', 'liability')) l
  ASOF JOIN rates r ON l.currency = r.f AND l.base_currency = r.t AND l.posting_date >= r.rate_date
  WHERE l.currency <> l.base_currency),
months AS (
  SELECT entity, account, currency, base, CAST(unnest(range(min(month), (SELECT max(month) FROM lines) + 1, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM foreign_lines GROUP BY entity, account, currency, base),
balances AS (
  SELECT m.entity, m.account, m.currency, m.month, m.base, last_day(m.month) AS month_end, sum(amount) AS balance, sum(booked) AS booked
  FROM months m JOIN foreign_lines l ON l.entity = m.entity AND l.account = m.account AND l.currency = m.currency AND l.month <= m.month
  GROUP BY ALL)
SELECT entity, account, currency, month, base, balance, booked, rate,
       round(CAST(balance AS DECIMAL(25,2)) * rate, 2), round(CAST(balance AS DECIMAL(25,2)) * rate, 2) - booked
FROM balances b ASOF JOIN rates r ON b.currency = r.f AND b.base = r.t AND b.month_end >= r.rate_date
