SELECT source_table, count(DISTINCT nid) AS nodes, count(*) AS row_count
FROM (SELECT 'd_node' AS source_table, nid FROM d_node
      UNION ALL SELECT 'd_node_revisions', nid FROM d_node_revisions
      UNION ALL SELECT 'd_term_node', nid FROM d_term_node
      UNION ALL SELECT 'd_search_index', sid FROM d_search_index
      UNION ALL SELECT 'd_content_field_class', nid FROM d_content_field_class
      UNION ALL SELECT 'd_content_field_fields', nid FROM d_content_field_fields
      UNION ALL SELECT 'd_content_type_scholarship', nid FROM d_content_type_scholarship)
GROUP BY source_table
