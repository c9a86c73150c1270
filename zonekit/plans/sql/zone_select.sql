-- Distinct zones with their three dictionary ids decoded (left joins).
SELECT z.capture_id, z.zone_id, z.start_tsc, z.end_tsc, z.depth, z.line, z.flags, z.thread_id,
       z.process_id, z.lock_ptr, a.content AS fullname_id_text, b.content AS filename_id_text,
       c.content AS path_id_text
FROM (__DISTINCT_ZONES__) z
LEFT JOIN (__DISTINCT_TEXTS__) a ON a.capture_id = z.capture_id AND a.id = z.fullname_id
LEFT JOIN (__DISTINCT_TEXTS__) b ON b.capture_id = z.capture_id AND b.id = z.filename_id
LEFT JOIN (__DISTINCT_TEXTS__) c ON c.capture_id = z.capture_id AND c.id = z.path_id
