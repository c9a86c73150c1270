-- Every zone with a name id, beside the id's total cycles overall and at its depth.
SELECT capture_id, zone_id, fullname_id, depth,
       CAST(sum(end_tsc - start_tsc) OVER (PARTITION BY capture_id, fullname_id) AS BIGINT) AS total_tsc,
       CAST(sum(end_tsc - start_tsc) OVER (PARTITION BY capture_id, fullname_id, depth) AS BIGINT) AS depth_total_tsc
FROM (__DISTINCT_ZONES__) WHERE fullname_id IS NOT NULL
