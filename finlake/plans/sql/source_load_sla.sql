-- Per source and agreed day, the first successful raw load against its agreed time.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) r(d)),
agreed AS (
  SELECT source_id, day, arg_max(weekdays, valid_from) AS weekdays, arg_max(due_minute, valid_from) AS due_minute
  FROM load_schedule JOIN days ON valid_from <= day GROUP BY source_id, day),
due AS (
  SELECT source_id, day, CAST(day AS TIMESTAMPTZ) + due_minute * INTERVAL 1 MINUTE AS due_at
  FROM agreed WHERE list_contains(weekdays, isodow(day))),
done AS (
  SELECT source_id, CAST(start_time AS DATE) AS day, min(end_time) AS finished_at
  FROM run_events WHERE layer = 'bronze' AND status = 'success' GROUP BY ALL)
SELECT source_id, day, due_at, finished_at,
       CASE WHEN finished_at IS NULL THEN 'missed' WHEN finished_at <= due_at THEN 'on_time' ELSE 'late' END,
       CASE WHEN finished_at > due_at THEN (epoch_us(finished_at) - epoch_us(due_at)) / 60e6 END
FROM due LEFT JOIN done USING (source_id, day)
