SELECT post_id, meta_key, row_number() OVER (ORDER BY post_id, meta_key) AS meta_id FROM attributes
