-- CSV lines split into unquoted cells, numbered per file after dropping empty lines.
WITH k AS (SELECT path, line_no, regexp_replace(line, '\r+$', '') AS text FROM csv_lines),
n AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) AS row_no FROM k WHERE text <> '')
SELECT path, line_no, CAST(row_no AS BIGINT) AS row_no,
       list_transform(regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                                THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
FROM n
