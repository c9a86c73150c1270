-- Span of each capture in cycles over all of its zones.
SELECT capture_id, max(end_tsc) - min(start_tsc) AS elapsed_tsc FROM zones GROUP BY 1
