-- Requests and distinct paths per calendar day of listed_at.
SELECT CAST(listed_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT path) AS n_paths
FROM capture_manifest GROUP BY 1
