SELECT DISTINCT sid AS object_id, term_taxonomy_id, taxonomy, name
FROM d_search_index JOIN target_terms ON lower(rtrim(word, ' ')) = lower(rtrim(name, ' '))
WHERE trim(word, ' ') <> ''
QUALIFY term_id = min(term_id) OVER (PARTITION BY taxonomy, lower(rtrim(name, ' ')))
