SELECT tid, name, CASE WHEN name IS NOT NULL THEN slug END AS slug FROM slugged_terms
