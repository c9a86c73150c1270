-- Kind counts and inferred kind per file and column.
WITH s AS (__CSV_SCAN__),
w AS (SELECT path, max(len(cells)) AS n_cols, count(*) FILTER (WHERE row_no > 1) AS n_data FROM s GROUP BY 1),
g AS (SELECT path, n_data, CAST(i AS INTEGER) AS col_no FROM w, range(1, n_cols + 1) AS r(i)),
h AS (SELECT path, CAST(i AS INTEGER) AS col_no, cells[i] AS header FROM s, range(1, len(cells) + 1) AS r(i) WHERE row_no = 1),
k AS (SELECT path, col_no, count(*) FILTER (WHERE kind = 'integer') AS n_integer,
             count(*) FILTER (WHERE kind = 'float') AS n_float, count(*) FILTER (WHERE kind = 'text') AS n_text
      FROM (__CSV_CELLS__) GROUP BY 1, 2)
SELECT g.path, g.col_no, h.header, coalesce(n_integer, 0) AS n_integer, coalesce(n_float, 0) AS n_float,
       coalesce(n_text, 0) AS n_text,
       g.n_data - coalesce(n_integer, 0) - coalesce(n_float, 0) - coalesce(n_text, 0) AS n_missing,
       CASE WHEN coalesce(n_text, 0) = 0 AND coalesce(n_float, 0) = 0 AND coalesce(n_integer, 0) > 0 THEN 'integer'
            WHEN coalesce(n_text, 0) = 0 AND coalesce(n_float, 0) > 0 THEN 'float' ELSE 'text' END AS kind
FROM g LEFT JOIN h USING (path, col_no) LEFT JOIN k USING (path, col_no)
