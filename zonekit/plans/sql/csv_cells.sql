-- Data cells with their kind.
SELECT path, line_no, CAST(i AS INTEGER) AS col_no, cells[i] AS cell,
       CASE WHEN regexp_matches(cells[i], '^\s*[+-]?[0-9]+\s*$') AND length(regexp_replace(cells[i], '[^0-9]', '', 'g')) <= 38 THEN 'integer'
            WHEN regexp_matches(cells[i], '(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$') THEN 'float'
            ELSE 'text' END AS kind
FROM (__CSV_SCAN__), range(1, len(cells) + 1) AS r(i)
WHERE row_no > 1
