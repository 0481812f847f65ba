SELECT DISTINCT nid AS object_id, label, vid FROM major_rows WHERE is_latest AND label IS NOT NULL
