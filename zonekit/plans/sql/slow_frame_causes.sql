-- Frames above their group's mean duration, with the name whose self cycles exceed their mean most.
WITH f AS (
  SELECT z.capture_id, z.zone_id AS root_zone_id, t.content AS name, end_tsc - start_tsc AS d
  FROM (__DISTINCT_ZONES__) z LEFT JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  WHERE depth = 0 AND end_tsc >= start_tsc),
g AS (SELECT capture_id, name, count(*) AS n, sum(d) AS total FROM f GROUP BY ALL),
b AS (SELECT f.*, r.name AS part, coalesce(r.self_tsc, 0) AS s
      FROM f JOIN (__ROOT_BREAKDOWN__) r USING (capture_id, root_zone_id)),
u AS (SELECT capture_id, name, part, sum(s) AS total FROM b GROUP BY ALL),
x AS (
  SELECT b.capture_id, b.root_zone_id, b.name, b.d, b.d * g.n - g.total AS over, g.n, b.part, b.s * g.n - u.total AS part_over
  FROM b JOIN g ON g.capture_id = b.capture_id AND g.name IS NOT DISTINCT FROM b.name
  JOIN u ON u.capture_id = b.capture_id AND u.name IS NOT DISTINCT FROM b.name AND u.part IS NOT DISTINCT FROM b.part
  WHERE b.d * g.n > g.total)
SELECT capture_id, root_zone_id, name, d AS duration_tsc, CAST(over // n AS BIGINT) AS excess_tsc,
       part AS cause, CAST(part_over // n AS BIGINT) AS cause_tsc
FROM x QUALIFY row_number() OVER (PARTITION BY capture_id, root_zone_id ORDER BY part_over DESC, part NULLS LAST) = 1
