-- Per-capture profile report lines in the report CSV dialect.
WITH p AS (__ZONE_PROFILE__)
SELECT DISTINCT capture_id, CAST(1 AS BIGINT) AS line_no,
       'excl,incl,num_inst,name,thread,num_parts,min_depth,max_depth' AS line FROM p
UNION ALL
SELECT capture_id, CAST(rank + 1 AS BIGINT),
       concat_ws(',', coalesce(CAST(excl AS VARCHAR), ''), coalesce(CAST(incl AS VARCHAR), ''),
                 CAST(num_inst AS VARCHAR),
                 CASE WHEN regexp_matches(name, '[,"\r\n]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
                 CAST(thread AS VARCHAR), CAST(num_parts AS VARCHAR), CAST(min_depth AS VARCHAR), CAST(max_depth AS VARCHAR))
FROM p
