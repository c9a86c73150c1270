-- Cycles per second per capture from the two central distinct clock samples.
WITH s AS (SELECT DISTINCT capture_id, tick, tsc FROM ticks),
o AS (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY tick, tsc) - 1 AS pos,
             count(*) OVER (PARTITION BY capture_id) AS n FROM s),
a AS (SELECT * FROM o WHERE pos = n // 2),
b AS (SELECT * FROM o WHERE pos = n // 2 + 1),
ses AS (SELECT capture_id, arg_min(ticks_per_second, row_id) AS tps FROM session_info GROUP BY 1),
caps AS (SELECT capture_id FROM ticks UNION SELECT capture_id FROM session_info),
cnt AS (SELECT capture_id, count(*) AS n_ticks FROM s GROUP BY 1),
r AS (
  SELECT caps.capture_id, coalesce(cnt.n_ticks, 0) AS n_ticks,
         CASE WHEN cnt.n_ticks >= 3 AND b.tick <> a.tick
              THEN (CAST(b.tsc AS DOUBLE) - CAST(a.tsc AS DOUBLE)) / (CAST(b.tick AS DOUBLE) - CAST(a.tick AS DOUBLE)) * CAST(ses.tps AS DOUBLE) END AS rate
  FROM caps LEFT JOIN cnt USING (capture_id) LEFT JOIN a USING (capture_id)
  LEFT JOIN b USING (capture_id) LEFT JOIN ses USING (capture_id))
SELECT capture_id, CAST(n_ticks AS BIGINT) AS n_ticks, CASE WHEN rate <> 0 THEN rate END AS rate FROM r
