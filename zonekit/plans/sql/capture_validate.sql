-- One status per distinct requested path.
WITH r AS (SELECT path, min(capture_id) AS capture_id FROM capture_manifest GROUP BY path)
SELECT r.path, r.capture_id,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN f.size_bytes > 0 AND (octet_length(f.head) < 16 OR hex(f.head[1:16]) <> '53514C69746520666F726D6174203300') THEN 'not_a_database'
            ELSE 'ok' END AS status
FROM r LEFT JOIN file_heads f ON f.path = r.path
