-- Global names with their usage; global_id values are not fixed, so they are left out.
WITH used AS (SELECT DISTINCT capture_id, fullname_id AS id FROM zones),
t AS (__DISTINCT_TEXTS__),
p AS (SELECT t.* FROM t JOIN used USING (capture_id, id))
SELECT content AS name, count(DISTINCT capture_id) AS n_captures, count(*) AS n_ids FROM p GROUP BY 1
