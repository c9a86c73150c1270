-- One overview row per capture with zones: sizes, span in cycles and seconds.
WITH z AS (SELECT DISTINCT ON (capture_id, zone_id) * FROM zones),
t AS (SELECT DISTINCT ON (capture_id, id) capture_id, id, content FROM zone_texts),
rate AS (__CLOCK_RATE__),
s AS (
  SELECT z.capture_id, count(*) AS n_zones, count(DISTINCT z.thread_id) AS n_threads,
         count(DISTINCT t.content) AS n_names,
         count(*) FILTER (WHERE z.end_tsc IS NULL) AS n_open,
         count(*) FILTER (WHERE t.content IS NULL) AS n_unnamed,
         max(z.end_tsc) - min(z.start_tsc) AS elapsed_tsc
  FROM z LEFT JOIN t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
  GROUP BY 1)
SELECT s.capture_id, s.n_zones, s.n_threads, s.n_names, s.n_open, s.n_unnamed, s.elapsed_tsc,
       r.rate, CAST(s.elapsed_tsc AS DOUBLE) / r.rate AS elapsed_s
FROM s LEFT JOIN rate r USING (capture_id)
