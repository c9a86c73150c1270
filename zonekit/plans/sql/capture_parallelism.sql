-- Cycles of each capture's span with exactly so many threads in a top-level zone.
WITH e AS (SELECT capture_id, min(start_tsc) AS lo, max(end_tsc) AS hi FROM zones GROUP BY 1
           HAVING max(end_tsc) > min(start_tsc)),
t AS (SELECT * FROM (__DISTINCT_ZONES__) WHERE depth = 0 AND end_tsc > start_tsc),
p AS (SELECT capture_id, start_tsc AS edge FROM t UNION SELECT capture_id, end_tsc FROM t
      UNION SELECT capture_id, lo FROM e UNION SELECT capture_id, hi FROM e),
s AS (SELECT *, lead(edge) OVER (PARTITION BY capture_id ORDER BY edge) AS until FROM p),
n AS (SELECT s.capture_id, edge, until, count(DISTINCT thread_id) AS n_busy
      FROM s LEFT JOIN t ON t.capture_id = s.capture_id AND start_tsc <= edge AND end_tsc >= until
      WHERE until IS NOT NULL GROUP BY ALL)
SELECT capture_id, n_busy, CAST(sum(until - edge) AS BIGINT) AS tsc,
       CAST(CAST(sum(until - edge) AS HUGEINT) * 100000 // (any_value(hi) - any_value(lo)) AS BIGINT) AS share
FROM n JOIN e USING (capture_id) GROUP BY capture_id, n_busy
