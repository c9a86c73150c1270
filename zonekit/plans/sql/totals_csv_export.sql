-- Per-capture totals report lines in the report CSV dialect.
WITH t AS (__ZONE_TOTALS__)
SELECT DISTINCT capture_id, CAST(1 AS BIGINT) AS line_no, 'time,fullname' AS line FROM t
UNION ALL
SELECT capture_id, CAST(rank + 1 AS BIGINT),
       coalesce(CAST(time AS VARCHAR), '') || ',' ||
       CASE WHEN regexp_matches(fullname, '[,"\r\n]') THEN '"' || replace(fullname, '"', '""') || '"' ELSE fullname END
FROM t
