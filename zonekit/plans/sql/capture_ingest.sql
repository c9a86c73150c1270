-- Rows read and rows kept per capture and table.
SELECT capture_id, 'zones' AS table_name, count(*) AS rows_read, count(DISTINCT zone_id) AS rows_written FROM zones GROUP BY 1
UNION ALL
SELECT capture_id, 'zone_texts', count(*), count(DISTINCT id) FROM zone_texts GROUP BY 1
UNION ALL
SELECT capture_id, 'session_info', count(*), count(DISTINCT row_id) FROM session_info GROUP BY 1
UNION ALL
SELECT capture_id, 'ticks', count(*), count(DISTINCT (tick, tsc)) FROM ticks GROUP BY 1
