-- Every ancestor of every zone through repeated containment.
WITH RECURSIVE p AS (SELECT capture_id, parent_zone_id, child_zone_id FROM (__DIRECT_PAIRS__)),
a(capture_id, zone_id, ancestor_zone_id, distance) AS (
  SELECT capture_id, child_zone_id, parent_zone_id, 1 FROM p
  UNION
  SELECT a.capture_id, a.zone_id, p.parent_zone_id, a.distance + 1
  FROM a JOIN p ON p.capture_id = a.capture_id AND p.child_zone_id = a.ancestor_zone_id)
SELECT DISTINCT capture_id, zone_id, ancestor_zone_id, CAST(distance AS INTEGER) AS distance FROM a
