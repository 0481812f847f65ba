SELECT term_id, name, slug, term_group FROM categories
