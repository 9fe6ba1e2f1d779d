-- source_run_summary: reference result in DuckDB SQL over the landed tables.
WITH ev AS (SELECT DISTINCT * FROM run_events),
fin AS (SELECT run_id, status, end_time, rows_processed, error_message,
               row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC NULLS LAST, (status = 'failed') DESC) AS rn
        FROM ev WHERE status IN ('success', 'failed')),
grp AS (SELECT run_id, max(source_id) AS source_id, max(layer) AS layer, min(start_time) AS start_time FROM ev GROUP BY run_id),
runs AS (
  SELECT g.run_id, g.source_id, g.layer, coalesce(f.status, 'running') AS status, g.start_time, f.end_time,
         f.rows_processed, f.error_message,
         CAST((epoch_us(f.end_time) - epoch_us(g.start_time)) / 1e6 AS DOUBLE) AS duration_seconds
  FROM grp g LEFT JOIN fin f ON g.run_id = f.run_id AND f.rn = 1)
SELECT source_id, layer, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS unfinished,
       CAST(coalesce(sum(rows_processed) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_loaded,
       max(end_time) FILTER (WHERE status = 'success') AS last_success_end,
       avg(duration_seconds) FILTER (WHERE status IN ('success', 'failed')) AS mean_duration_seconds
FROM runs GROUP BY source_id, layer
