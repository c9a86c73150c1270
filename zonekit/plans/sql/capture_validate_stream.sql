-- Status and first listing time of each distinct requested path.
SELECT m.path,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN f.size_bytes > 0 AND (octet_length(f.head) < 16 OR hex(f.head[1:16]) <> '53514C69746520666F726D6174203300') THEN 'not_a_database'
            ELSE 'ok' END AS status,
       m.first_listed_at
FROM (SELECT path, min(listed_at) AS first_listed_at FROM capture_manifest GROUP BY 1) m
LEFT JOIN file_heads f ON f.path = m.path
