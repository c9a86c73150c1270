-- Each capture's first session row and how many distinct rows it has.
SELECT capture_id,
       arg_min(ticks_per_second, row_id) AS ticks_per_second,
       arg_min_null(started_at, row_id) AS started_at,
       arg_min_null(platform, row_id) AS platform,
       arg_min_null(build_label, row_id) AS build_label,
       count(DISTINCT row_id) AS n_rows
FROM session_info GROUP BY capture_id
