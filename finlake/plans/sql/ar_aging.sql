-- ar_aging: reference result in DuckDB SQL over the landed tables.
WITH ari AS (
  SELECT invoice_id, customer_id, customer_name, entity_code, amount, currency, invoice_date, due_date, terms_days, source_file, landed_at, batch_id FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, entity_code DESC NULLS LAST, currency DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, terms_days DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM ar_invoices) WHERE rn = 1),
rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id) AS rn FROM cash_receipts) WHERE rn = 1),
ari2 AS (SELECT * FROM ari WHERE invoice_date <= DATE '2024-03-30'),
rec2 AS (SELECT * FROM rec WHERE receipt_date <= DATE '2024-03-30'),
ap_rows AS (
  SELECT r.invoice_id, r.receipt_id, r.receipt_date, r.amount AS r_amount, i.amount AS i_amount,
         sum(r.amount) OVER (PARTITION BY r.invoice_id ORDER BY r.receipt_date, r.receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS paid
  FROM rec2 r JOIN ari2 i ON r.invoice_id = i.invoice_id WHERE r.amount IS NOT NULL),
per_inv AS (
  SELECT invoice_id, count(*) AS receipts, sum(r_amount) AS applied, min(receipt_date) FILTER (WHERE paid >= i_amount) AS reached
  FROM ap_rows GROUP BY invoice_id),
app AS (
  SELECT i.invoice_id, i.customer_id, i.entity_code, i.invoice_date, i.due_date, i.amount,
         CAST(coalesce(p.receipts, 0) AS BIGINT) AS receipts, CAST(coalesce(p.applied, 0) AS DECIMAL(28,2)) AS applied,
         CAST(i.amount - coalesce(p.applied, 0) AS DECIMAL(28,2)) AS open_amount,
         CASE WHEN i.amount <= 0 THEN 'credit' WHEN coalesce(p.receipts, 0) = 0 THEN 'unpaid'
              WHEN coalesce(p.applied, 0) >= i.amount THEN 'paid' ELSE 'partial' END AS status,
         CASE WHEN i.amount > 0 AND coalesce(p.applied, 0) >= i.amount AND coalesce(p.receipts, 0) > 0 THEN p.reached END AS paid_date
  FROM ari2 i LEFT JOIN per_inv p ON i.invoice_id = p.invoice_id)
SELECT customer_id, CASE WHEN due_date IS NULL THEN 'no_due_date' WHEN (DATE '2024-03-30' - due_date) <= 0 THEN 'current' WHEN (DATE '2024-03-30' - due_date) <= 30 THEN '1-30' WHEN (DATE '2024-03-30' - due_date) <= 60 THEN '31-60' WHEN (DATE '2024-03-30' - due_date) <= 90 THEN '61-90' ELSE '90+' END AS bucket, CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(open_amount) AS DECIMAL(28,2)) AS open_amount
FROM app WHERE open_amount > 0 GROUP BY ALL
