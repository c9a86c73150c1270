-- Catalog entries of type table.
SELECT capture_id, name FROM capture_catalog WHERE type = 'table'
