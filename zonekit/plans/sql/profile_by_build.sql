-- Mean profile shares per platform, build and name.
WITH s AS (SELECT capture_id, arg_min_null(platform, row_id) AS platform, arg_min_null(build_label, row_id) AS build_label
           FROM session_info GROUP BY 1)
SELECT s.platform, s.build_label, p.name, count(*) AS n_captures, avg(p.incl) AS mean_incl, avg(p.excl) AS mean_excl
FROM (__ZONE_PROFILE__) p LEFT JOIN s USING (capture_id)
GROUP BY 1, 2, 3
