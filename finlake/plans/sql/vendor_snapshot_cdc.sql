-- vendor_snapshot_cdc: reference result in DuckDB SQL over the landed tables.
WITH vr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, vendor_id ORDER BY updated_at DESC NULLS LAST, vendor_name DESC NULLS LAST, tax_id DESC NULLS LAST, country DESC NULLS LAST, payment_terms DESC NULLS LAST, status DESC NULLS LAST, bank_account DESC NULLS LAST) AS rn
    FROM vendor_master) WHERE rn = 1),
ext AS (SELECT batch_id, min(landed_at) AS extract_at, row_number() OVER (ORDER BY batch_id) AS pos FROM vendor_master GROUP BY batch_id),
vp AS (SELECT vr.*, ext.pos, ext.extract_at FROM vr JOIN ext USING (batch_id)),
w AS (
  SELECT *, lag(pos) OVER win AS prev_pos, lead(pos) OVER win AS next_pos,
         list_sort(list_filter([CASE WHEN vendor_name IS DISTINCT FROM lag(vendor_name) OVER win THEN 'vendor_name' END, CASE WHEN tax_id IS DISTINCT FROM lag(tax_id) OVER win THEN 'tax_id' END, CASE WHEN country IS DISTINCT FROM lag(country) OVER win THEN 'country' END, CASE WHEN payment_terms IS DISTINCT FROM lag(payment_terms) OVER win THEN 'payment_terms' END, CASE WHEN status IS DISTINCT FROM lag(status) OVER win THEN 'status' END, CASE WHEN bank_account IS DISTINCT FROM lag(bank_account) OVER win THEN 'bank_account' END], lambda x: x IS NOT NULL)) AS diff
  FROM vp WINDOW win AS (PARTITION BY vendor_id ORDER BY pos)),
cdc AS (
  SELECT vendor_id, batch_id, 'insert' AS change, CAST([] AS VARCHAR[]) AS changed_columns FROM w WHERE prev_pos IS NULL OR prev_pos <> pos - 1
  UNION ALL
  SELECT vendor_id, batch_id, 'update', diff FROM w WHERE prev_pos = pos - 1 AND len(diff) > 0
  UNION ALL
  SELECT w.vendor_id, e.batch_id, 'delete', CAST([] AS VARCHAR[]) FROM w JOIN ext e ON e.pos = w.pos + 1
  WHERE w.next_pos IS NULL OR w.next_pos <> w.pos + 1)
SELECT * FROM cdc
