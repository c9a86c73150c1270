-- Pairs, distinct parents and child cycles per (parent name, child name).
SELECT p.capture_id, a.content AS parent_name, b.content AS child_name, count(*) AS n_pairs,
       count(DISTINCT p.parent_zone_id) AS n_parents, CAST(coalesce(sum(p.child_dur), 0) AS BIGINT) AS child_tsc
FROM (__DIRECT_PAIRS__) p
LEFT JOIN (__DISTINCT_TEXTS__) a ON a.capture_id = p.capture_id AND a.id = p.parent_fullname_id
LEFT JOIN (__DISTINCT_TEXTS__) b ON b.capture_id = p.capture_id AND b.id = p.child_fullname_id
GROUP BY 1, 2, 3
