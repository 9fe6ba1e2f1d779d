-- The last published rate of each pair, for every day from its first to its last rate.
WITH rates AS (
  SELECT upper(trim(from_currency)) AS f, upper(trim(to_currency)) AS t, rate_date,
         first(rate ORDER BY published_at DESC NULLS LAST, rate DESC) AS rate
  FROM fx_rates WHERE rate > 0 GROUP BY ALL),
days AS (SELECT f, t, CAST(unnest(range(min(rate_date), max(rate_date) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM rates GROUP BY f, t)
SELECT days.f, days.t, day, rate, rate_date
FROM days ASOF JOIN rates ON days.f = rates.f AND days.t = rates.t AND days.day >= rates.rate_date
