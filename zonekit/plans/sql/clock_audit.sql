-- Clock-sample checks per capture.
WITH s AS (SELECT DISTINCT capture_id, tick, tsc FROM ticks),
caps AS (SELECT capture_id FROM ticks UNION SELECT capture_id FROM session_info),
raw AS (SELECT capture_id, count(*) AS n_rows FROM ticks GROUP BY 1),
d AS (SELECT capture_id, count(*) AS n_distinct FROM s GROUP BY 1),
sh AS (SELECT capture_id, count(*) FILTER (WHERE n >= 2) AS n_shared_ticks
       FROM (SELECT capture_id, tick, count(*) AS n FROM s GROUP BY 1, 2) GROUP BY 1),
bk AS (SELECT capture_id, count(*) FILTER (WHERE nt < tsc) AS n_backwards
       FROM (SELECT capture_id, tsc, lead(tsc) OVER (PARTITION BY capture_id ORDER BY tick, tsc) AS nt FROM s) GROUP BY 1),
se AS (SELECT capture_id, count(DISTINCT row_id) AS n_session_rows FROM session_info GROUP BY 1)
SELECT caps.capture_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_distinct, 0) AS n_distinct,
       coalesce(n_shared_ticks, 0) AS n_shared_ticks, coalesce(n_backwards, 0) AS n_backwards,
       coalesce(n_session_rows, 0) AS n_session_rows,
       coalesce(n_distinct, 0) >= 3 AND coalesce(n_session_rows, 0) >= 1 AS usable
FROM caps LEFT JOIN raw USING (capture_id) LEFT JOIN d USING (capture_id) LEFT JOIN sh USING (capture_id)
LEFT JOIN bk USING (capture_id) LEFT JOIN se USING (capture_id)
