-- Zone counts and cycles per name in power-of-two duration buckets.
WITH d AS (
  SELECT z.capture_id, t.content AS name, z.end_tsc - z.start_tsc AS d
  FROM (__DISTINCT_ZONES__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  WHERE z.end_tsc - z.start_tsc >= 0)
SELECT capture_id, name,
       CAST(CASE WHEN d = 0 THEN -1 ELSE length(bin(d)) - 1 END AS INTEGER) AS bucket,
       count(*) AS n_zones, CAST(sum(d) AS BIGINT) AS sum_tsc
FROM d GROUP BY 1, 2, 3
