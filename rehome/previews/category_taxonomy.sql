SELECT term_taxonomy_id, term_id, taxonomy, description, parent FROM vocabulary WHERE taxonomy = 'category'
