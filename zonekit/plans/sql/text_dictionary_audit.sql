-- Dictionary checks per capture.
WITH t AS (__DISTINCT_TEXTS__),
caps AS (SELECT capture_id FROM zone_texts UNION SELECT capture_id FROM zones),
raw AS (SELECT capture_id, count(*) AS n_rows FROM zone_texts GROUP BY 1),
ids AS (SELECT capture_id, count(*) AS n_ids, count(*) FILTER (WHERE content = '') AS n_empty FROM t GROUP BY 1),
pt AS (SELECT capture_id, content, count(*) AS n FROM t GROUP BY 1, 2),
sh AS (SELECT capture_id, count(*) FILTER (WHERE n >= 2) AS n_shared_texts FROM pt GROUP BY 1),
f AS (SELECT capture_id, content,
             translate(regexp_replace(content, '^ +| +$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fold
      FROM pt),
fs AS (SELECT capture_id, fold, count(*) AS v FROM f GROUP BY 1, 2),
col AS (SELECT f.capture_id, count(*) FILTER (WHERE fs.v >= 2) AS n_folded_collisions
        FROM f JOIN fs USING (capture_id, fold) GROUP BY 1),
used AS (SELECT DISTINCT capture_id, id FROM (
           SELECT capture_id, fullname_id AS id FROM zones UNION ALL SELECT capture_id, filename_id FROM zones
           UNION ALL SELECT capture_id, path_id FROM zones) WHERE id IS NOT NULL),
mi AS (SELECT u.capture_id, count(*) AS n_missing_ids FROM used u
       WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.capture_id = u.capture_id AND t.id = u.id) GROUP BY 1)
SELECT caps.capture_id, coalesce(raw.n_rows, 0) AS n_rows, coalesce(ids.n_ids, 0) AS n_ids,
       coalesce(sh.n_shared_texts, 0) AS n_shared_texts, coalesce(col.n_folded_collisions, 0) AS n_folded_collisions,
       coalesce(ids.n_empty, 0) AS n_empty, coalesce(mi.n_missing_ids, 0) AS n_missing_ids
FROM caps LEFT JOIN raw USING (capture_id) LEFT JOIN ids USING (capture_id) LEFT JOIN sh USING (capture_id)
LEFT JOIN col USING (capture_id) LEFT JOIN mi USING (capture_id)
