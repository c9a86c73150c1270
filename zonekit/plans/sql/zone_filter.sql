-- Zones whose decoded name begins with 'Render::' exactly.
SELECT z.capture_id, z.zone_id, t.content AS name, z.thread_id, z.depth, z.start_tsc, z.end_tsc
FROM (__DISTINCT_ZONES__) z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
WHERE starts_with(t.content, 'Render::')
