WITH cells AS (
    FROM (SELECT nid, vid, COLUMNS('^field_')::VARCHAR FROM d_content_type_scholarship)
    UNPIVOT INCLUDE NULLS (new_value FOR meta_key IN (COLUMNS('^field_')))
)
SELECT vid, meta_key, nid, lag(vid) OVER history AS previous_vid, lag(new_value) OVER history AS old_value,
       new_value
FROM cells
WINDOW history AS (PARTITION BY nid, meta_key ORDER BY vid)
QUALIFY previous_vid IS NOT NULL AND old_value IS DISTINCT FROM new_value
