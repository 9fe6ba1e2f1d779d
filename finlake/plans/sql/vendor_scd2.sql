-- vendor_scd2: reference result in DuckDB SQL over the landed tables.
WITH vr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, vendor_id ORDER BY updated_at DESC NULLS LAST, vendor_name DESC NULLS LAST, tax_id DESC NULLS LAST, country DESC NULLS LAST, payment_terms DESC NULLS LAST, status DESC NULLS LAST, bank_account DESC NULLS LAST) AS rn
    FROM vendor_master) WHERE rn = 1),
ext AS (SELECT batch_id, min(landed_at) AS extract_at, row_number() OVER (ORDER BY batch_id) AS pos FROM vendor_master GROUP BY batch_id),
vp AS (SELECT vr.*, ext.pos, ext.extract_at FROM vr JOIN ext USING (batch_id)),
lagged AS (
  SELECT *, lag(pos) OVER w AS prev_pos,
         vendor_name IS DISTINCT FROM lag(vendor_name) OVER w OR tax_id IS DISTINCT FROM lag(tax_id) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR payment_terms IS DISTINCT FROM lag(payment_terms) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR bank_account IS DISTINCT FROM lag(bank_account) OVER w AS changed
  FROM vp WINDOW w AS (PARTITION BY vendor_id ORDER BY pos)),
starts AS (SELECT *, CASE WHEN prev_pos IS NULL OR prev_pos <> pos - 1 OR changed THEN 1 ELSE 0 END AS st FROM lagged),
ver AS (SELECT *, sum(st) OVER (PARTITION BY vendor_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vno FROM starts),
vg AS (SELECT vendor_id, vno, min(pos) AS first_pos, max(pos) AS last_pos FROM ver GROUP BY vendor_id, vno),
scd AS (
  SELECT v.vendor_id, v.vendor_name, v.tax_id, v.country, v.payment_terms, v.status, v.bank_account, v.extract_at AS valid_from, e.extract_at AS valid_to,
         e.extract_at IS NULL AS is_current
  FROM vg JOIN ver v ON v.vendor_id = vg.vendor_id AND v.pos = vg.first_pos
  LEFT JOIN ext e ON e.pos = vg.last_pos + 1)
SELECT * FROM scd
