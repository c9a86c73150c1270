-- The self-time profile restricted to usable captures.
WITH ok AS (
  SELECT DISTINCT m.capture_id FROM capture_manifest m JOIN file_heads f ON f.path = m.path
  WHERE f.size_bytes = 0 OR hex(f.head[1:16]) = '53514C69746520666F726D6174203300'),
sc AS (__CAPTURE_SCHEMA_CHECK__)
SELECT p.* FROM (__ZONE_PROFILE__) p
WHERE p.capture_id IN (SELECT capture_id FROM ok) AND p.capture_id IN (SELECT capture_id FROM sc WHERE usable)
