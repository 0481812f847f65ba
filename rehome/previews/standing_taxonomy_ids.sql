SELECT tid AS term_id, (SELECT term_taxonomy_id FROM target_terms t WHERE t.term_id = tid) AS term_taxonomy_id
FROM d_term_data
