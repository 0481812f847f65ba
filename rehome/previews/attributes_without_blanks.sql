SELECT post_id, meta_key, meta_value FROM attributes WHERE meta_value IS DISTINCT FROM ''
