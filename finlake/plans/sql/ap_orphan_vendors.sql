-- ap_orphan_vendors: reference result in DuckDB SQL over the landed tables.
WITH a AS (SELECT regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') AS vid, invoice_id, landed_at FROM ap_invoices WHERE vendor_id IS NOT NULL AND regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') <> '')
SELECT vid AS vendor_id, CAST(count(DISTINCT regexp_replace(invoice_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g')) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS rows, min(landed_at) AS first_landed
FROM a WHERE vid NOT IN (SELECT regexp_replace(vendor_id, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') FROM vendor_master WHERE vendor_id IS NOT NULL) GROUP BY vid
