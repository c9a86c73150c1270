-- The merged zones table: one row per key.
SELECT capture_id, zone_id, thread_id, process_id, depth, start_tsc, end_tsc, line, flags, lock_ptr,
       fullname_id, filename_id, path_id
FROM (__DISTINCT_ZONES__)
