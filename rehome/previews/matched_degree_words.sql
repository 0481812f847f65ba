SELECT DISTINCT sid AS nid, word, name
FROM d_search_index JOIN degree_names ON lower(rtrim(word, ' ')) = lower(name)
WHERE type = 'field_15'
