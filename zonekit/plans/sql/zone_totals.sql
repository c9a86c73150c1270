-- Raw cycles per name text per capture, ranked largest first.
WITH g AS (
  SELECT z.capture_id, t.content AS fullname, sum(z.end_tsc - z.start_tsc) AS time
  FROM (__DISTINCT_ZONES__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  GROUP BY 1, 2)
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY time DESC NULLS LAST, fullname) AS INTEGER) AS rank,
       CAST(time AS BIGINT) AS time, fullname
FROM g
