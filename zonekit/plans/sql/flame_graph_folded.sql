-- Folded stacks through each zone's smallest-id containing parent.
WITH RECURSIVE p AS (SELECT capture_id, parent_zone_id, child_zone_id FROM (__DIRECT_PAIRS__)),
sp AS (SELECT capture_id, child_zone_id AS zone_id, min(parent_zone_id) AS parent FROM p GROUP BY 1, 2),
z AS (SELECT z.*, coalesce(t.content, '?') AS label, sp.parent
      FROM (__ZONE_CHILD_TOTALS__) z
      LEFT JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
      LEFT JOIN sp ON sp.capture_id = z.capture_id AND sp.zone_id = z.zone_id),
s(capture_id, zone_id, stack) AS (
  SELECT capture_id, zone_id, label FROM z WHERE parent IS NULL
  UNION ALL
  SELECT z.capture_id, z.zone_id, s.stack || ';' || z.label
  FROM s JOIN z ON z.capture_id = s.capture_id AND z.parent = s.zone_id)
SELECT s.capture_id, s.stack, count(*) AS n_zones, CAST(sum(z.end_tsc - z.start_tsc - z.child_tsc) AS BIGINT) AS self_tsc
FROM s JOIN z ON z.capture_id = s.capture_id AND z.zone_id = s.zone_id
WHERE z.end_tsc IS NOT NULL
GROUP BY 1, 2
