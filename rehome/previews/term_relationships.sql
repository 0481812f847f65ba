SELECT object_id, term_taxonomy_id FROM term_links
