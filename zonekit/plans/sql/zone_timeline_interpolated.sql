-- Zone bounds in seconds, interpolated between the clock points around each bound.
WITH pts AS (SELECT DISTINCT capture_id, tick, tsc FROM ticks),
ses AS (SELECT capture_id, arg_min(ticks_per_second, row_id) AS tps FROM session_info GROUP BY 1),
ok AS (SELECT capture_id FROM pts GROUP BY 1 HAVING count(DISTINCT tsc) >= 2),
z AS (__DISTINCT_ZONES__),
b AS (SELECT capture_id, zone_id, 's' AS side, start_tsc AS x FROM z
      UNION ALL SELECT capture_id, zone_id, 'e', end_tsc FROM z),
lastp AS (SELECT capture_id, max(tsc) AS vm FROM pts GROUP BY 1),
firstp AS (SELECT capture_id, min(tsc) AS v0 FROM pts GROUP BY 1),
pick AS (
  SELECT b.capture_id, b.zone_id, b.side, b.x,
    CASE WHEN b.x < f.v0 THEN
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id ORDER BY tsc, tick LIMIT 1)
         WHEN b.x >= l.vm THEN
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id AND tsc < l.vm ORDER BY tsc DESC, tick DESC LIMIT 1)
         ELSE
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id AND tsc <= b.x ORDER BY tsc DESC, tick DESC LIMIT 1)
    END AS a,
    CASE WHEN b.x < f.v0 THEN
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id AND tsc > f.v0 ORDER BY tsc, tick LIMIT 1)
         WHEN b.x >= l.vm THEN
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id ORDER BY tsc DESC, tick DESC LIMIT 1)
         ELSE
           (SELECT struct_pack(t := tick, s := tsc) FROM pts WHERE pts.capture_id = b.capture_id AND tsc > b.x ORDER BY tsc, tick LIMIT 1)
    END AS bb
  FROM b JOIN ok USING (capture_id) JOIN firstp f USING (capture_id) JOIN lastp l USING (capture_id)
  WHERE b.x IS NOT NULL),
secs AS (
  SELECT p.capture_id, p.zone_id, p.side,
         (CAST(p.a.t AS DOUBLE) + (CAST(p.x AS DOUBLE) - CAST(p.a.s AS DOUBLE)) * (CAST(p.bb.t AS DOUBLE) - CAST(p.a.t AS DOUBLE))
            / (CAST(p.bb.s AS DOUBLE) - CAST(p.a.s AS DOUBLE))) / CAST(ses.tps AS DOUBLE) AS sec
  FROM pick p JOIN ses USING (capture_id))
SELECT z.capture_id, z.zone_id, s1.sec AS start_s, s2.sec AS end_s
FROM z LEFT JOIN secs s1 ON s1.capture_id = z.capture_id AND s1.zone_id = z.zone_id AND s1.side = 's'
LEFT JOIN secs s2 ON s2.capture_id = z.capture_id AND s2.zone_id = z.zone_id AND s2.side = 'e'
