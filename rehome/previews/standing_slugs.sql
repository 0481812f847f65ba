SELECT term_id, slug, lower(name).replace(',', ' and').replace('&', 'and').replace(' ', '_') AS new_slug
FROM target_terms
