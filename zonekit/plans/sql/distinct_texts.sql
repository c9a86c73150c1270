SELECT DISTINCT ON (capture_id, id) capture_id, id, content FROM zone_texts
