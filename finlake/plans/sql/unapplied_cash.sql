-- unapplied_cash: reference result in DuckDB SQL over the landed tables.
WITH ari AS (
  SELECT invoice_id, customer_id, customer_name, entity_code, amount, currency, invoice_date, due_date, terms_days, source_file, landed_at, batch_id FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, entity_code DESC NULLS LAST, currency DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, terms_days DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM ar_invoices) WHERE rn = 1),
rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id) AS rn FROM cash_receipts) WHERE rn = 1)
SELECT receipt_id, customer_id, amount, receipt_date,
       CASE WHEN invoice_id IS NULL THEN 'no_invoice_ref' ELSE 'unknown_invoice' END AS reason
FROM rec WHERE invoice_id IS NULL OR invoice_id NOT IN (SELECT invoice_id FROM ar_invoices WHERE invoice_id IS NOT NULL)
