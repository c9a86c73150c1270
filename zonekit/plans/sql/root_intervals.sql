-- Depth-0 zones with known ends, with the largest end among earlier ones on the thread.
SELECT capture_id, thread_id, zone_id, start_tsc, end_tsc,
       max(end_tsc) OVER (PARTITION BY capture_id, thread_id ORDER BY start_tsc, end_tsc, zone_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
FROM (__DISTINCT_ZONES__) WHERE depth = 0 AND end_tsc IS NOT NULL AND end_tsc >= start_tsc
