SELECT term_id, coalesce(c.name, t.name) AS name, coalesce(c.slug, t.slug) AS slug,
       coalesce(c.term_group, t.term_group) AS term_group,
       CASE WHEN c.name IS NULL THEN 'kept' WHEN t.name IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM categories c FULL JOIN target_terms t USING (term_id)
