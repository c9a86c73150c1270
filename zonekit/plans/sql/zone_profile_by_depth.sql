-- The self-time profile grouped by name text and depth.
WITH z AS (__ZONE_CHILD_TOTALS__),
el AS (SELECT capture_id, max(end_tsc) - min(start_tsc) AS elapsed FROM zones GROUP BY 1),
g AS (
  SELECT z.capture_id, t.content AS name, z.depth,
         sum(z.end_tsc - z.start_tsc) AS total, sum(z.child_tsc) AS childsum,
         count(DISTINCT z.start_tsc) AS num_inst, min(z.thread_id) AS thread,
         sum(greatest(z.n_children, 1)) AS num_parts
  FROM z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  GROUP BY 1, 2, 3),
p AS (
  SELECT g.*,
         CAST(trunc(CAST(total - childsum AS HUGEINT) * 100000 / nullif(el.elapsed, 0)) AS BIGINT) AS excl,
         CAST(trunc(CAST(total AS HUGEINT) * 100000 / nullif(el.elapsed, 0)) AS BIGINT) AS incl
  FROM g JOIN el USING (capture_id))
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY excl DESC NULLS LAST, name, depth) AS INTEGER) AS rank,
       excl, incl, num_inst, name, thread, CAST(num_parts AS BIGINT) AS num_parts,
       depth AS min_depth, depth AS max_depth
FROM p
