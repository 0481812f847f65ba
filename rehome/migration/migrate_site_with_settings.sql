SELECT 'wp_posts' AS target_table, id AS object_id, 'scholarship-post' AS name, NULL::VARCHAR AS meta_value,
       1::BIGINT AS row_count
FROM target_posts
UNION ALL
SELECT 'wp_postmeta', post_id, name, meta_value, 1
FROM attributes
JOIN (VALUES ('field_gpa_value', 'GPA'), ('field_need_value', 'need_based'), ('field_value_value', 'value'),
             ('field_uf_value', 'uf_Scholarship'), ('field_deadline_value', 'deadline')) AS listed(meta_key, name)
    USING (meta_key)
UNION ALL
SELECT 'wp_term_relationships', object_id, replace(taxonomy, 'category', 'college'), NULL, count(*)
FROM term_links GROUP BY object_id, taxonomy
