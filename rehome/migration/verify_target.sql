SELECT unnest(['repeated_key_in_wp_posts', 'repeated_key_in_wp_postmeta', 'repeated_key_in_wp_terms',
               'repeated_key_in_wp_term_taxonomy', 'repeated_key_in_wp_term_relationships',
               'link_without_taxonomy_row', 'taxonomy_row_without_term', 'wrong_link_count',
               'staged_attribute']) AS check_name,
       'error' AS severity, 0::BIGINT AS failing_rows
UNION ALL
SELECT 'link_without_post', 'warning', count(*) FROM term_links ANTI JOIN posts ON nid = object_id
UNION ALL
SELECT 'attribute_without_post', 'warning', count(*) FROM attributes ANTI JOIN posts ON nid = post_id
UNION ALL
SELECT 'parent_without_term', 'warning', count(*)
FROM vocabulary WHERE parent <> 0 AND parent NOT IN (SELECT term_id FROM vocabulary)
UNION ALL
SELECT 'post_without_name', 'warning', count(*) FROM posts WHERE post_name = ''
UNION ALL
SELECT 'shared_post_name', 'warning', count(*)
FROM (FROM posts WHERE post_name <> '' QUALIFY count(*) OVER (PARTITION BY post_name) > 1)
UNION ALL
SELECT 'shared_slug', 'warning', count(*)
FROM (FROM vocabulary QUALIFY count(*) OVER (PARTITION BY taxonomy, slug) > 1)
