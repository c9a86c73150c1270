-- Pairs of children of one parent overlapping by a positive length.
WITH p AS (__DIRECT_PAIRS__)
SELECT a.capture_id, a.parent_zone_id, a.child_zone_id AS zone_id_a, b.child_zone_id AS zone_id_b,
       least(a.child_end, b.child_end) - greatest(a.child_start, b.child_start) AS overlap_tsc
FROM p a JOIN p b ON a.capture_id = b.capture_id AND a.parent_zone_id = b.parent_zone_id
 AND a.child_zone_id < b.child_zone_id
WHERE least(a.child_end, b.child_end) - greatest(a.child_start, b.child_start) > 0
