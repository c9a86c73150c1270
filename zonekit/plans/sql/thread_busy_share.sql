-- Union length of each thread's top-level zones as parts per 100000 of the capture span.
WITH r AS (__ROOT_INTERVALS__),
busy AS (SELECT capture_id, thread_id,
                sum(greatest(0, end_tsc - greatest(start_tsc, coalesce(prior_max, start_tsc)))) AS busy_tsc
         FROM r GROUP BY 1, 2),
th AS (SELECT capture_id, thread_id, count(*) FILTER (WHERE depth = 0) AS n_roots FROM (__DISTINCT_ZONES__) GROUP BY 1, 2),
el AS (SELECT capture_id, max(end_tsc) - min(start_tsc) AS elapsed FROM zones GROUP BY 1)
SELECT th.capture_id, th.thread_id, th.n_roots, CAST(coalesce(busy.busy_tsc, 0) AS BIGINT) AS busy_tsc,
       CAST(trunc(CAST(coalesce(busy.busy_tsc, 0) AS HUGEINT) * 100000 / nullif(el.elapsed, 0)) AS BIGINT) AS busy_share
FROM th LEFT JOIN busy USING (capture_id, thread_id) LEFT JOIN el USING (capture_id)
