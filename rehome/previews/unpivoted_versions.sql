SELECT nid, vid, meta_key, meta_value
FROM (SELECT nid, vid, COLUMNS('^field_')::VARCHAR FROM d_content_type_scholarship)
UNPIVOT INCLUDE NULLS (meta_value FOR meta_key IN (COLUMNS('^field_')))
WHERE meta_value IS NOT NULL OR meta_key IN ('field_need_value', 'field_uf_value')
