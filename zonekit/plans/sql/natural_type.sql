-- Every data cell typed as integer, float or text.
SELECT path, line_no, col_no, kind,
       CASE WHEN kind = 'integer' THEN CAST(trim(cell, ' \t\n\r') AS DECIMAL(38,0)) END AS int_value,
       CASE WHEN kind = 'integer' THEN CAST(trim(cell, ' \t\n\r') AS DOUBLE)
            WHEN kind = 'float' AND regexp_matches(cell, '(?i)^\s*[+-]?nan\s*$') THEN CAST('nan' AS DOUBLE)
            WHEN kind = 'float' THEN CAST(trim(cell, ' \t\n\r') AS DOUBLE) END AS float_value,
       cell AS text
FROM (__CSV_CELLS__)
