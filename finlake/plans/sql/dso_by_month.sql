-- dso_by_month: reference result in DuckDB SQL over the landed tables.
WITH ari AS (
  SELECT invoice_id, customer_id, customer_name, entity_code, amount, currency, invoice_date, due_date, terms_days, source_file, landed_at, batch_id FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC NULLS LAST, amount DESC NULLS LAST, invoice_id DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, entity_code DESC NULLS LAST, currency DESC NULLS LAST, invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, terms_days DESC NULLS LAST, source_file DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn FROM ar_invoices) WHERE rn = 1),
rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id) AS rn FROM cash_receipts) WHERE rn = 1),
months AS (SELECT CAST(unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01']) AS DATE) AS month),
ents AS (SELECT DISTINCT entity_code FROM ari),
grid AS (SELECT e.entity_code, m.month, CAST(last_day(m.month) AS DATE) AS me FROM ents e CROSS JOIN months m),
s AS (SELECT g.entity_code, g.month,
        coalesce((SELECT sum(amount) FROM ari i WHERE i.entity_code = g.entity_code AND date_trunc('month', i.invoice_date) = g.month), 0) AS sales,
        coalesce((SELECT sum(amount) FROM ari i WHERE i.entity_code = g.entity_code AND i.invoice_date <= g.me), 0)
        - coalesce((SELECT sum(r.amount) FROM rec r JOIN ari i ON r.invoice_id = i.invoice_id
                    WHERE i.entity_code = g.entity_code AND i.invoice_date <= g.me AND r.receipt_date <= g.me AND r.amount IS NOT NULL), 0) AS ending_ar,
        day(g.me) AS days
      FROM grid g)
SELECT entity_code, month, CAST(sales AS DECIMAL(28,2)) AS sales, CAST(ending_ar AS DECIMAL(28,2)) AS ending_ar,
       CASE WHEN sales > 0 THEN CAST(ending_ar AS DOUBLE) / CAST(sales AS DOUBLE) * days END AS dso FROM s
