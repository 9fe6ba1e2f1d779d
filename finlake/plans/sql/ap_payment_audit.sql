-- ap_payment_audit: reference result in DuckDB SQL over the landed tables.
WITH cl AS (
  SELECT NULLIF(regexp_replace(invoice_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS invoice_id, NULLIF(regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS vendor_id, NULLIF(regexp_replace(po_number, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS po_number,
         CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS invoice_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS due_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END AS amount,
         NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, NULLIF(regexp_replace(status, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS status, NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description,
         source_file, landed_at, batch_id,
         CAST((CASE WHEN NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM ap_invoices),
pay AS (SELECT DISTINCT invoice_id, entity_code, payment_date, paid_amount FROM ap_settlements WHERE payment_date IS NOT NULL),
known AS (
  SELECT pay.payment_date, cl.*, upper(cl.status) IN ('APPROVED', 'VOID') AS decided
  FROM pay JOIN cl USING (invoice_id)
  WHERE cl.landed_at < CAST(pay.payment_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'),
latest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, vendor_id DESC NULLS LAST, po_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) = 1),
decision AS (SELECT * FROM known WHERE decided QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, vendor_id DESC NULLS LAST, po_number DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, currency DESC NULLS LAST, description DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) = 1)
SELECT p.invoice_id, p.entity_code, l.vendor_id, p.payment_date, p.paid_amount, l.amount AS amount_due,
       list_filter([CASE WHEN p.paid_amount <> l.amount THEN 'amount_differs' END,
                    CASE WHEN l.invoice_id IS NOT NULL AND d.invoice_id IS NULL THEN 'not_approved' END,
                    CASE WHEN l.invoice_id IS NULL THEN 'unknown_invoice' END,
                    CASE WHEN upper(d.status) = 'VOID' THEN 'voided' END], lambda x: x IS NOT NULL) AS findings
FROM pay p LEFT JOIN latest l USING (invoice_id) LEFT JOIN decision d USING (invoice_id)
