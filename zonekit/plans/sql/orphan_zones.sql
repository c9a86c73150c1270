-- Nested zones with no containing parent, and the reason.
WITH z AS (__DISTINCT_ZONES__)
SELECT c.capture_id, c.zone_id, c.thread_id, c.depth,
       CASE WHEN c.end_tsc IS NULL THEN 'open'
            WHEN EXISTS (SELECT 1 FROM z p WHERE p.capture_id = c.capture_id AND p.thread_id = c.thread_id
                           AND p.depth = c.depth - 1 AND p.start_tsc <= c.start_tsc AND c.start_tsc <= p.end_tsc
                           AND c.end_tsc > p.end_tsc) THEN 'overhang'
            ELSE 'no_container' END AS reason
FROM z c
WHERE c.depth > 0 AND NOT EXISTS (
  SELECT 1 FROM z p WHERE p.capture_id = c.capture_id AND p.thread_id = c.thread_id AND p.depth = c.depth - 1
    AND p.start_tsc <= c.start_tsc AND c.start_tsc <= p.end_tsc AND c.end_tsc <= p.end_tsc)
