-- Distinct zones with their number of direct children and the children's total duration.
SELECT z.*, coalesce(k.n_children, 0) AS n_children, coalesce(k.child_tsc, 0) AS child_tsc
FROM (__DISTINCT_ZONES__) z
LEFT JOIN (SELECT capture_id, parent_zone_id, count(*) AS n_children, sum(child_dur) AS child_tsc
           FROM (__DIRECT_PAIRS__) GROUP BY 1, 2) k
  ON k.capture_id = z.capture_id AND k.parent_zone_id = z.zone_id
