SELECT object_id, v.name, term_id, term_taxonomy_id
FROM term_links JOIN vocabulary v USING (term_taxonomy_id)
WHERE v.taxonomy <> 'category'
