-- Zone start in seconds and duration in milliseconds using each capture's calibrated rate.
WITH z AS (SELECT DISTINCT ON (capture_id, zone_id) * FROM zones),
t AS (SELECT DISTINCT ON (capture_id, id) capture_id, id, content FROM zone_texts),
rate AS (__CLOCK_RATE__)
SELECT z.capture_id, z.zone_id, t.content AS name, z.thread_id,
       CAST(z.start_tsc AS DOUBLE) / r.rate AS start_s,
       CAST(z.end_tsc - z.start_tsc AS DOUBLE) * 1000.0 / r.rate AS duration_ms,
       z.depth
FROM z LEFT JOIN t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
LEFT JOIN rate r ON r.capture_id = z.capture_id
