WITH held(source_column, missing_id, kind) AS (
    SELECT 'd_node.vid', vid, 'revision' FROM d_node WHERE vid IS NOT NULL
    UNION ALL SELECT 'd_node_revisions.nid', nid, 'node' FROM d_node_revisions
    UNION ALL SELECT 'd_term_node.nid', nid, 'node' FROM d_term_node
    UNION ALL SELECT 'd_search_index.sid', sid, 'node' FROM d_search_index
    UNION ALL SELECT 'd_content_field_class.nid', nid, 'node' FROM d_content_field_class
    UNION ALL SELECT 'd_content_field_fields.nid', nid, 'node' FROM d_content_field_fields
    UNION ALL SELECT 'd_content_type_scholarship.nid', nid, 'node' FROM d_content_type_scholarship
    UNION ALL SELECT 'd_term_node.tid', tid, 'term' FROM d_term_node
    UNION ALL SELECT 'd_term_hierarchy.tid', tid, 'term' FROM d_term_hierarchy
    UNION ALL SELECT 'd_term_hierarchy.parent', parent, 'term' FROM d_term_hierarchy WHERE parent <> 0
),
existing(missing_id, kind) AS (
    SELECT vid, 'revision' FROM d_node_revisions
    UNION ALL SELECT nid, 'node' FROM d_node
    UNION ALL SELECT tid, 'term' FROM d_term_data
)
SELECT source_column, missing_id, count(*) AS row_count
FROM held ANTI JOIN existing USING (missing_id, kind)
GROUP BY ALL
