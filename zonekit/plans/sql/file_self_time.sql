-- Self cycles per decoded source file.
SELECT z.capture_id, t.content AS file, count(*) AS n_zones,
       CAST(sum(z.end_tsc - z.start_tsc - z.child_tsc) AS BIGINT) AS self_tsc
FROM (__ZONE_CHILD_TOTALS__) z LEFT JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.filename_id
GROUP BY 1, 2
