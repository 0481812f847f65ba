SELECT term_taxonomy_id, term_id, name, slug, term_group,
       CASE taxonomy WHEN 'post_tag' THEN 'category' ELSE taxonomy END AS taxonomy
FROM target_terms
