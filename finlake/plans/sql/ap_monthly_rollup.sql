-- ap_monthly_rollup: reference result in DuckDB SQL over the landed tables.
WITH cl AS (
  SELECT NULLIF(regexp_replace(invoice_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS invoice_id, NULLIF(regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS vendor_id, NULLIF(regexp_replace(po_number, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS po_number,
         CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS invoice_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS due_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END AS amount,
         NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, NULLIF(regexp_replace(status, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS status, NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description,
         source_file, landed_at, batch_id,
         CAST((CASE WHEN NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM ap_invoices),
inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id, min(batch_id) OVER (PARTITION BY invoice_id) AS first_batch,
           min(landed_at) OVER (PARTITION BY invoice_id) AS first_landed,
           row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, vendor_id DESC NULLS LAST, po_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM cl WHERE invoice_id IS NOT NULL) WHERE rn = 1),
vr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, vendor_id ORDER BY updated_at DESC NULLS LAST, vendor_name DESC NULLS LAST, tax_id DESC NULLS LAST, country DESC NULLS LAST, payment_terms DESC NULLS LAST, status DESC NULLS LAST, bank_account DESC NULLS LAST) AS rn
    FROM vendor_master) WHERE rn = 1),
ext AS (SELECT batch_id, min(landed_at) AS extract_at, row_number() OVER (ORDER BY batch_id) AS pos FROM vendor_master GROUP BY batch_id),
vp AS (SELECT vr.*, ext.pos, ext.extract_at FROM vr JOIN ext USING (batch_id)),
latest AS (SELECT vendor_id, regexp_replace(vendor_name, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS vendor_name FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY batch_id DESC) AS rn FROM vr) WHERE rn = 1),
m AS (SELECT vendor_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total
      FROM inv WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT m.vendor_id, m.month, l.vendor_name, m.invoices, m.amount_total FROM m LEFT JOIN latest l ON m.vendor_id = l.vendor_id
