-- Rows written per capture and table after de-duplication.
SELECT capture_id, table_name, rows_written FROM (__CAPTURE_INGEST__)
