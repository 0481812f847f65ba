WITH versions(source_table, nid, vid) AS (
    SELECT 'd_node_revisions', nid, vid FROM d_node_revisions
    UNION ALL SELECT 'd_content_field_class', nid, vid FROM d_content_field_class
    UNION ALL SELECT 'd_content_field_fields', nid, vid FROM d_content_field_fields
    UNION ALL SELECT 'd_content_type_scholarship', nid, vid FROM d_content_type_scholarship
)
SELECT nid, source_table, n.vid AS node_vid, max(v.vid) AS latest_vid,
       count(DISTINCT v.vid) FILTER (v.vid > n.vid) AS newer_versions
FROM d_node n JOIN versions v USING (nid)
WHERE type = 'scholarship'
GROUP BY nid, source_table, n.vid
HAVING max(v.vid) <> n.vid
