-- cleanse_ap_invoices: reference result in DuckDB SQL over the landed tables.
WITH cl AS (
  SELECT NULLIF(regexp_replace(invoice_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS invoice_id, NULLIF(regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS vendor_id, NULLIF(regexp_replace(po_number, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS po_number,
         CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS invoice_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END AS due_date, CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END AS amount,
         NULLIF(regexp_replace(currency, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS currency, NULLIF(regexp_replace(status, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS status, NULLIF(regexp_replace(description, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS description,
         source_file, landed_at, batch_id,
         CAST((CASE WHEN NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(NULLIF(regexp_replace(amount, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DECIMAL(18,2)) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(invoice_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END)
            + (CASE WHEN NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') IS NOT NULL AND (CASE WHEN regexp_matches(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(NULLIF(regexp_replace(due_date, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g'), '') AS DATE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS bad_fields
  FROM ap_invoices)
SELECT * FROM cl
