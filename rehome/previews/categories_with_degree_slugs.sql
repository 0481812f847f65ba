SELECT term_id, name, slug FROM categories WHERE slug IN (SELECT lower(name) FROM degree_names)
