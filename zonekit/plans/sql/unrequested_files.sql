-- Store files that no request names.
SELECT path, size_bytes, modified_at FROM file_heads f
WHERE NOT EXISTS (SELECT 1 FROM capture_manifest m WHERE m.path = f.path)
