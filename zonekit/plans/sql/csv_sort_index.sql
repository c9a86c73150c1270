-- Row order of each report by each of its headings, ascending and descending.
WITH r AS (SELECT * FROM (__CSV_SCAN__)),
h AS (SELECT path, len(cells) AS n FROM r WHERE row_no = 1),
s AS (SELECT path, line_no, CAST(i AS INTEGER) AS col_no, coalesce(cells[i], '') AS c
      FROM r JOIN h USING (path), range(1, 1000) AS g(i) WHERE row_no > 1 AND i <= n),
k AS (SELECT *,
        CASE WHEN regexp_matches(c, '^\s*[+-]?[0-9]+\s*$') AND length(regexp_replace(c, '[^0-9]', '', 'g')) <= 38 THEN 'integer'
             WHEN regexp_matches(c, '(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$') THEN 'float'
             ELSE 'text' END AS kind FROM s),
f AS (SELECT *,
        CASE WHEN kind = 'float' AND regexp_matches(c, '(?i)^\s*[+-]?nan\s*$') THEN CAST('nan' AS DOUBLE)
             WHEN kind <> 'text' THEN CAST(trim(c, ' \t\n\r') AS DOUBLE) END AS num FROM k),
v AS (SELECT path, col_no, line_no, kind = 'text' AS words, num,
        CASE WHEN kind = 'integer' THEN CAST(trim(c, ' \t\n\r') AS HUGEINT)
             WHEN abs(num) < 1e38 THEN CAST(floor(num) AS HUGEINT) END AS exact,
        CASE WHEN kind = 'text' THEN c END AS txt FROM f)
SELECT path, line_no, col_no,
       row_number() OVER (PARTITION BY path, col_no ORDER BY words, num, exact NULLS FIRST, txt COLLATE "binary", line_no) AS asc_rank,
       row_number() OVER (PARTITION BY path, col_no ORDER BY words DESC, num DESC, exact DESC NULLS LAST, txt COLLATE "binary" DESC, line_no) AS desc_rank
FROM v
