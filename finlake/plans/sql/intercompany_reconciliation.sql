-- Balances of each pair of entities up to each month's end, computed from all lines anew per month.
WITH counted AS (
  SELECT DISTINCT line_id, upper(trim(entity_code)) AS e, upper(trim(partner_entity)) AS p, upper(trim(currency)) AS currency,
         document_ref, amount, CAST(date_trunc('month', posting_date) AS DATE) AS month
  FROM intercompany_lines WHERE amount IS NOT NULL AND trim(partner_entity) <> ''),
lines AS (SELECT *, least(e, p) AS a, greatest(e, p) AS b FROM counted WHERE e <> p),
months AS (
  SELECT a, b, currency, CAST(unnest(range(min(month), (SELECT max(month) FROM lines) + 1, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM lines GROUP BY a, b, currency),
documents AS (
  SELECT m.a, m.b, m.currency, m.month, document_ref, coalesce(sum(amount) FILTER (e = m.a), 0) AS of_a,
         coalesce(sum(amount) FILTER (e = m.b), 0) AS of_b
  FROM months m JOIN lines l ON l.a = m.a AND l.b = m.b AND l.currency IS NOT DISTINCT FROM m.currency AND l.month <= m.month
  GROUP BY ALL)
SELECT a, b, currency, month, sum(of_a), sum(of_b), sum(of_a + of_b), sum(of_a + of_b) = 0,
       count(*) FILTER (document_ref IS NOT NULL AND of_a + of_b <> 0)
FROM documents GROUP BY a, b, currency, month
