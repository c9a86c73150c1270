-- Per name text: distinct starts, joined parent-child rows, a thread and the depth range.
WITH z AS (__ZONE_CHILD_TOTALS__)
SELECT z.capture_id, t.content AS name, count(DISTINCT z.start_tsc) AS num_inst,
       CAST(sum(greatest(z.n_children, 1)) AS BIGINT) AS num_parts, min(z.thread_id) AS thread,
       min(z.depth) AS min_depth, max(z.depth) AS max_depth
FROM z JOIN (__DISTINCT_TEXTS__) t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
GROUP BY 1, 2
