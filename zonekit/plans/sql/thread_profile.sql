-- Total and self cycles per thread and name text.
SELECT z.capture_id, z.thread_id, t.content AS name, count(*) AS n_zones,
       CAST(sum(z.end_tsc - z.start_tsc) AS BIGINT) AS total_tsc,
       CAST(sum(z.end_tsc - z.start_tsc) - sum(z.child_tsc) AS BIGINT) AS self_tsc
FROM (__ZONE_CHILD_TOTALS__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
GROUP BY 1, 2, 3
