-- Least-squares slope of tsc on tick over distinct samples, times the tick rate.
WITH s AS (SELECT DISTINCT capture_id, tick, tsc FROM ticks),
f AS (SELECT capture_id, count(*) AS n_ticks, count(DISTINCT tick) AS nt,
             regr_slope(CAST(tsc AS DOUBLE), CAST(tick AS DOUBLE)) AS slope FROM s GROUP BY 1),
ses AS (SELECT capture_id, arg_min(ticks_per_second, row_id) AS tps FROM session_info GROUP BY 1)
SELECT f.capture_id, f.n_ticks, CASE WHEN nt >= 2 THEN slope * CAST(ses.tps AS DOUBLE) END AS rate
FROM f LEFT JOIN ses USING (capture_id)
