-- The clock table as CSV lines for captures whose catalog lists tmticks.
WITH h AS (SELECT DISTINCT capture_id FROM capture_catalog
           WHERE type = 'table' AND translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'tmticks')
SELECT capture_id, 'tick,tsc' AS line FROM h
UNION ALL
SELECT t.capture_id, CAST(t.tick AS VARCHAR) || ',' || CAST(t.tsc AS VARCHAR) FROM ticks t JOIN h USING (capture_id)
