SELECT post_id, meta_key, meta_value FROM attributes UNION ALL SELECT * FROM staged_labels
