-- Direct parent-child pairs by inclusive interval containment (plain self-join).
SELECT p.capture_id, p.zone_id AS parent_zone_id, c.zone_id AS child_zone_id,
       c.end_tsc - c.start_tsc AS child_dur, p.fullname_id AS parent_fullname_id,
       c.fullname_id AS child_fullname_id, c.depth AS child_depth,
       c.start_tsc AS child_start, c.end_tsc AS child_end
FROM (__DISTINCT_ZONES__) p JOIN (__DISTINCT_ZONES__) c
  ON c.capture_id = p.capture_id AND c.thread_id = p.thread_id AND c.depth = p.depth + 1
 AND p.start_tsc <= c.start_tsc AND c.start_tsc <= p.end_tsc AND c.end_tsc <= p.end_tsc
