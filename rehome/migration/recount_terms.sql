SELECT v.taxonomy, v.source_tid, v.name, count(l.object_id) AS count
FROM vocabulary v LEFT JOIN term_links l USING (term_taxonomy_id)
GROUP BY ALL
