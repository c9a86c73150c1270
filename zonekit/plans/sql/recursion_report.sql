-- Per name: zones, zones with a same-name ancestor, and the deepest same-name chain.
WITH RECURSIVE p AS (SELECT capture_id, parent_zone_id, child_zone_id FROM (__DIRECT_PAIRS__)),
z AS (SELECT z.capture_id, z.zone_id, t.content AS name
      FROM (__DISTINCT_ZONES__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id),
c(capture_id, zone_id, name, at_zone, cnt) AS (
  SELECT capture_id, zone_id, name, zone_id, 1 FROM z
  UNION ALL
  SELECT c.capture_id, c.zone_id, c.name, p.parent_zone_id,
         c.cnt + CASE WHEN pz.name = c.name THEN 1 ELSE 0 END
  FROM c JOIN p ON p.capture_id = c.capture_id AND p.child_zone_id = c.at_zone
  LEFT JOIN z pz ON pz.capture_id = p.capture_id AND pz.zone_id = p.parent_zone_id),
m AS (SELECT capture_id, zone_id, name, max(cnt) AS cnt FROM c GROUP BY 1, 2, 3)
SELECT capture_id, name, count(*) AS n_zones, count(*) FILTER (WHERE cnt >= 2) AS n_recursive,
       CAST(max(cnt) AS INTEGER) AS max_self_depth
FROM m GROUP BY 1, 2
