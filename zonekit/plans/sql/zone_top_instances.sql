-- Ten longest instances per name text, ties by zone id.
WITH r AS (
  SELECT z.capture_id, t.content AS name, z.zone_id, z.thread_id, z.start_tsc,
         z.end_tsc - z.start_tsc AS duration_tsc,
         row_number() OVER (PARTITION BY z.capture_id, t.content ORDER BY z.end_tsc - z.start_tsc DESC, z.zone_id) AS rank
  FROM (__DISTINCT_ZONES__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  WHERE z.end_tsc IS NOT NULL)
SELECT capture_id, name, CAST(rank AS INTEGER) AS rank, zone_id, thread_id, start_tsc, duration_tsc
FROM r WHERE rank <= 10
