SELECT term_id, name, taxonomy FROM target_terms UNION ALL SELECT NULL, name, 'degree' FROM degree_names
