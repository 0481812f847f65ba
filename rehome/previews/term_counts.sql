SELECT term_taxonomy_id, term_id, v.taxonomy, description, parent, count(object_id) AS count
FROM vocabulary v LEFT JOIN term_links USING (term_taxonomy_id)
GROUP BY ALL
