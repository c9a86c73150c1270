-- Cycles and zone count per name id, NULL ids forming their own group.
SELECT capture_id, fullname_id, CAST(sum(end_tsc - start_tsc) AS BIGINT) AS total_tsc, count(*) AS n_zones
FROM (__DISTINCT_ZONES__) GROUP BY 1, 2
