-- Data rows of each report ranked by the first cell in natural order, ties by line number.
WITH s AS (SELECT path, line_no, coalesce(cells[1], '') AS c FROM (__CSV_SCAN__) WHERE row_no > 1),
k AS (SELECT *,
        CASE WHEN regexp_matches(c, '^\s*[+-]?[0-9]+\s*$') AND length(regexp_replace(c, '[^0-9]', '', 'g')) <= 38 THEN 'integer'
             WHEN regexp_matches(c, '(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$') THEN 'float'
             ELSE 'text' END AS kind FROM s),
v AS (SELECT *,
        CASE WHEN kind = 'integer' THEN CAST(trim(c, ' \t\n\r') AS DOUBLE)
             WHEN kind = 'float' AND regexp_matches(c, '(?i)^\s*[+-]?nan\s*$') THEN CAST('nan' AS DOUBLE)
             WHEN kind = 'float' THEN CAST(trim(c, ' \t\n\r') AS DOUBLE) END AS num,
        CASE WHEN kind = 'integer' THEN CAST(trim(c, ' \t\n\r') AS DECIMAL(38,0)) END AS exact FROM k)
SELECT path, line_no,
       row_number() OVER (PARTITION BY path ORDER BY kind = 'text', num, exact NULLS FIRST,
                          CASE WHEN kind = 'text' THEN c END COLLATE "binary", line_no) AS sort_rank,
       c AS sort_cell
FROM v
