-- Zones and cycles of each name in each hundredth of its capture.
WITH e AS (SELECT capture_id, min(start_tsc) AS first, max(end_tsc) - min(start_tsc) AS span FROM zones GROUP BY 1),
s AS (SELECT capture_id, CAST(k AS INTEGER) AS slice,
             CAST(first + CAST(k AS HUGEINT) * span // 100 AS BIGINT) AS lo,
             CAST(first + CAST(k + 1 AS HUGEINT) * span // 100 AS BIGINT) AS hi FROM e, range(100) AS r(k))
SELECT z.capture_id, content AS name, slice, count(*) AS n_zones,
       CAST(sum(least(end_tsc, hi) - greatest(start_tsc, lo)) AS BIGINT) AS tsc
FROM (__DISTINCT_ZONES__) z
JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
JOIN s ON s.capture_id = z.capture_id AND least(end_tsc, hi) > greatest(start_tsc, lo)
WHERE end_tsc > start_tsc
GROUP BY ALL
