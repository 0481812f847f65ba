SELECT post_id, meta_key, CASE meta_key WHEN 'field_expire_value' THEN meta_value[:10] ELSE meta_value END AS meta_value
FROM attributes
