SELECT post_id, meta_key, meta_value FROM staged_labels
