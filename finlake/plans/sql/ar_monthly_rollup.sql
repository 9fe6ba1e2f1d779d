-- ar_monthly_rollup: reference result in DuckDB SQL over the landed tables.
WITH ari AS (
  SELECT invoice_id, customer_id, customer_name, entity_code, amount, currency, invoice_date, due_date, terms_days, source_file, landed_at, batch_id FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, entity_code DESC NULLS LAST, currency DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, terms_days DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM ar_invoices) WHERE rn = 1),
rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id) AS rn FROM cash_receipts) WHERE rn = 1),
nm AS (SELECT customer_id, nm AS customer_name FROM (
  SELECT customer_id, regexp_replace(customer_name, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS nm, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, regexp_replace(customer_name, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') DESC NULLS LAST) AS rn
  FROM ar_invoices) WHERE rn = 1),
m AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS invoices, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total FROM ari GROUP BY ALL)
SELECT m.customer_id, m.month, nm.customer_name, m.invoices, m.amount_total FROM m LEFT JOIN nm ON m.customer_id = nm.customer_id
