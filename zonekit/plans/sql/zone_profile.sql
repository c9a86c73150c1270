-- Self and total time per name text in parts per 100000 of each capture's span,
-- with a plain (unbinned) containment self-join.
WITH z AS (SELECT DISTINCT ON (capture_id, zone_id) * FROM zones),
t AS (SELECT DISTINCT ON (capture_id, id) capture_id, id, content FROM zone_texts),
el AS (SELECT capture_id, max(end_tsc) - min(start_tsc) AS elapsed FROM z GROUP BY capture_id),
kids AS (
  SELECT p.capture_id, p.zone_id, count(*) AS n_children,
         sum(c.end_tsc - c.start_tsc) AS child_tsc
  FROM z p JOIN z c
    ON c.capture_id = p.capture_id AND c.thread_id = p.thread_id AND c.depth = p.depth + 1
   AND c.start_tsc BETWEEN p.start_tsc AND p.end_tsc AND c.end_tsc <= p.end_tsc
  GROUP BY 1, 2),
g AS (
  SELECT z.capture_id, t.content AS name,
         sum(z.end_tsc - z.start_tsc) AS total,
         sum(coalesce(k.child_tsc, 0)) AS childsum,
         count(DISTINCT z.start_tsc) AS num_inst,
         min(z.thread_id) AS thread,
         sum(greatest(coalesce(k.n_children, 0), 1)) AS num_parts,
         min(z.depth) AS min_depth, max(z.depth) AS max_depth
  FROM z JOIN t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  LEFT JOIN kids k ON k.capture_id = z.capture_id AND k.zone_id = z.zone_id
  GROUP BY 1, 2),
p AS (
  SELECT g.*,
         CAST(trunc(CAST(total - childsum AS HUGEINT) * 100000 / nullif(el.elapsed, 0)) AS BIGINT) AS excl,
         CAST(trunc(CAST(total AS HUGEINT) * 100000 / nullif(el.elapsed, 0)) AS BIGINT) AS incl
  FROM g JOIN el USING (capture_id))
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY excl DESC NULLS LAST, name) AS INTEGER) AS rank,
       excl, incl, num_inst, name, thread, CAST(num_parts AS BIGINT) AS num_parts, min_depth, max_depth
FROM p
