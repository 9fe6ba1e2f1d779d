-- vendor_bank_changes: reference result in DuckDB SQL over the landed tables.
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
  WHERE w.next_pos IS NULL OR w.next_pos <> w.pos + 1),
ch AS (SELECT c.vendor_id, c.batch_id, e.extract_at AS changed_at, e.pos FROM cdc c JOIN ext e ON c.batch_id = e.batch_id
       WHERE c.change = 'update' AND list_contains(c.changed_columns, 'bank_account')),
ch2 AS (SELECT ch.*, o.bank_account AS old_bank_account, n.bank_account AS new_bank_account
        FROM ch JOIN vp n ON n.vendor_id = ch.vendor_id AND n.pos = ch.pos JOIN vp o ON o.vendor_id = ch.vendor_id AND o.pos = ch.pos - 1)
SELECT ch2.vendor_id, ch2.batch_id, ch2.changed_at, ch2.old_bank_account, ch2.new_bank_account,
       CAST(count(i.invoice_id) AS BIGINT) AS invoices, CAST(coalesce(sum(i.amount), 0) AS DECIMAL(28,2)) AS amount_total
FROM ch2 LEFT JOIN inv i ON i.vendor_id = ch2.vendor_id AND i.first_landed >= ch2.changed_at AND i.first_landed < ch2.changed_at + INTERVAL 30 DAY
GROUP BY ALL
