-- upsert_ap_invoices: reference result in DuckDB SQL over the landed tables.
WITH cl AS (
  SELECT NULLIF(regexp_replace(invoice_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS invoice_id, NULLIF(regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS vendor_id, NULLIF(regexp_replace(po_number, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS po_number,
         CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS invoice_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS due_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END AS amount,
         NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, NULLIF(regexp_replace(status, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS status, NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description,
         source_file, landed_at, batch_id,
         CAST((CASE WHEN NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM ap_invoices),
tgt AS (
  SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id FROM (
    SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, vendor_id DESC NULLS LAST, po_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM cl WHERE invoice_id IS NOT NULL AND batch_id <= 45) WHERE rn = 1
  UNION ALL SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id FROM cl WHERE invoice_id IS NULL AND batch_id <= 45),
src AS (
  SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id FROM (
    SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, vendor_id DESC NULLS LAST, po_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
    FROM cl WHERE invoice_id IS NOT NULL AND batch_id > 45) WHERE rn = 1
  UNION ALL SELECT invoice_id, vendor_id, po_number, invoice_date, due_date, amount, currency, status, description, source_file, landed_at, batch_id FROM cl WHERE invoice_id IS NULL AND batch_id > 45)
SELECT CASE WHEN s.p THEN s.invoice_id ELSE t.invoice_id END AS invoice_id, CASE WHEN s.p THEN s.vendor_id ELSE t.vendor_id END AS vendor_id, CASE WHEN s.p THEN s.po_number ELSE t.po_number END AS po_number, CASE WHEN s.p THEN s.invoice_date ELSE t.invoice_date END AS invoice_date, CASE WHEN s.p THEN s.due_date ELSE t.due_date END AS due_date, CASE WHEN s.p THEN s.amount ELSE t.amount END AS amount, CASE WHEN s.p THEN s.currency ELSE t.currency END AS currency, CASE WHEN s.p THEN s.status ELSE t.status END AS status, CASE WHEN s.p THEN s.description ELSE t.description END AS description, CASE WHEN s.p THEN s.source_file ELSE t.source_file END AS source_file, CASE WHEN s.p THEN s.landed_at ELSE t.landed_at END AS landed_at, CASE WHEN s.p THEN s.batch_id ELSE t.batch_id END AS batch_id
FROM (SELECT *, true AS p FROM tgt) t FULL OUTER JOIN (SELECT *, true AS p FROM src) s ON t.invoice_id = s.invoice_id
