-- Self cycles per name beneath each top-level zone.
WITH RECURSIVE p AS (SELECT capture_id, parent_zone_id, child_zone_id FROM (__DIRECT_PAIRS__)),
z AS (__ZONE_CHILD_TOTALS__),
r(capture_id, zone_id, root_zone_id) AS (
  SELECT capture_id, zone_id, zone_id FROM z WHERE depth = 0
  UNION
  SELECT r.capture_id, p.child_zone_id, r.root_zone_id
  FROM r JOIN p ON p.capture_id = r.capture_id AND p.parent_zone_id = r.zone_id)
SELECT r.capture_id, r.root_zone_id, t.content AS name, count(*) AS n_zones,
       CAST(sum(z.end_tsc - z.start_tsc - z.child_tsc) AS BIGINT) AS self_tsc
FROM r JOIN z ON z.capture_id = r.capture_id AND z.zone_id = r.zone_id
LEFT JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
GROUP BY 1, 2, 3
