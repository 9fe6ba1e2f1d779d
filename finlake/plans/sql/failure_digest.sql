-- failure_digest: reference result in DuckDB SQL over the landed tables.
WITH ev AS (SELECT DISTINCT * FROM run_events),
fin AS (SELECT run_id, status, end_time, rows_processed, error_message,
               row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC NULLS LAST, (status = 'failed') DESC) AS rn
        FROM ev WHERE status IN ('success', 'failed')),
grp AS (SELECT run_id, max(source_id) AS source_id, max(layer) AS layer, min(start_time) AS start_time FROM ev GROUP BY run_id),
runs AS (
  SELECT g.run_id, g.source_id, g.layer, coalesce(f.status, 'running') AS status, g.start_time, f.end_time,
         f.rows_processed, f.error_message,
         CAST((epoch_us(f.end_time) - epoch_us(g.start_time)) / 1e6 AS DOUBLE) AS duration_seconds
  FROM grp g LEFT JOIN fin f ON g.run_id = f.run_id AND f.rn = 1),
f AS (SELECT *, CASE WHEN (error_message IS NULL OR regexp_replace(error_message, '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') = '') THEN 'unknown'
                ELSE regexp_replace(split_part(regexp_extract(error_message, '^([^\r\n]*)', 1), ':', 1), '^[\s\p{Z}\x0B\x85\x1c-\x1f]+|[\s\p{Z}\x0B\x85\x1c-\x1f]+$', '', 'g') END AS error_class
      FROM runs WHERE status = 'failed')
SELECT source_id, error_class, CAST(count(DISTINCT run_id) AS BIGINT) AS failed_runs,
       min(end_time) AS first_failure, max(end_time) AS last_failure
FROM f GROUP BY source_id, error_class
