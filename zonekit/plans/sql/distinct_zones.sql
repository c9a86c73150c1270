SELECT DISTINCT ON (capture_id, zone_id) * FROM zones
