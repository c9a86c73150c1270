-- Per lock: zones, threads, cycles held by one thread or more and by several.
WITH z AS (SELECT * FROM (__DISTINCT_ZONES__) WHERE lock_ptr <> 0),
t AS (SELECT * FROM z WHERE end_tsc > start_tsc),
p AS (SELECT capture_id, lock_ptr, start_tsc AS edge FROM t UNION SELECT capture_id, lock_ptr, end_tsc FROM t),
s AS (SELECT *, lead(edge) OVER (PARTITION BY capture_id, lock_ptr ORDER BY edge) AS until FROM p),
n AS (SELECT capture_id, lock_ptr, edge, until, count(DISTINCT thread_id) AS threads
      FROM s JOIN t USING (capture_id, lock_ptr) WHERE start_tsc <= edge AND end_tsc >= until GROUP BY ALL),
h AS (SELECT capture_id, lock_ptr, sum(until - edge) AS held, max(threads) AS peak,
             sum(until - edge) FILTER (WHERE threads > 1) AS contended FROM n GROUP BY ALL),
u AS (SELECT capture_id, lock_ptr, count(*) AS n_zones, count(DISTINCT thread_id) AS n_threads FROM z GROUP BY ALL)
SELECT capture_id, lock_ptr, n_zones, n_threads, CAST(coalesce(held, 0) AS BIGINT) AS held_tsc,
       CAST(coalesce(contended, 0) AS BIGINT) AS contended_tsc, coalesce(peak, 0) AS peak_threads
FROM u LEFT JOIN h USING (capture_id, lock_ptr)
