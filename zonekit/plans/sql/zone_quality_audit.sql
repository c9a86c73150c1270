-- Counts of zone defects per capture.
WITH z AS (__DISTINCT_ZONES__),
t AS (__DISTINCT_TEXTS__),
raw AS (SELECT capture_id, count(*) AS n_rows FROM zones GROUP BY 1),
o AS (SELECT capture_id, count(*) AS n_orphan FROM (__ORPHAN_ZONES__) GROUP BY 1),
c AS (SELECT z.capture_id, count(*) AS n_zones,
             count(*) FILTER (WHERE z.end_tsc IS NULL) AS n_open,
             count(*) FILTER (WHERE z.end_tsc = z.start_tsc) AS n_zero,
             count(*) FILTER (WHERE z.end_tsc < z.start_tsc) AS n_negative,
             count(*) FILTER (WHERE z.fullname_id IS NULL) AS n_null_name,
             count(*) FILTER (WHERE z.fullname_id IS NOT NULL AND t.id IS NULL) AS n_unknown_name
      FROM z LEFT JOIN t ON t.capture_id = z.capture_id AND t.id = z.fullname_id GROUP BY 1)
SELECT raw.capture_id, raw.n_rows, c.n_zones, raw.n_rows - c.n_zones AS n_repeated, c.n_open, c.n_zero,
       c.n_negative, c.n_null_name, c.n_unknown_name, CAST(coalesce(o.n_orphan, 0) AS BIGINT) AS n_orphan
FROM raw JOIN c USING (capture_id) LEFT JOIN o USING (capture_id)
