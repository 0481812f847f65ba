-- DuckDB has no canonical decomposition. Its strip_accents also removes the marks of scripts other than Latin, Greek
-- and Cyrillic, so it is applied to the characters of those alone.
WITH forms AS (
    SELECT text, lower(rtrim(text, ' ')) AS folded,
           nfc_normalize(array_to_string(list_transform(
               string_split(folded, ''),
               lambda c: if(unicode(c) < 1155 OR unicode(c) BETWEEN 7680 AND 8191, strip_accents(c), c)), '')) AS bare
    FROM (SELECT name AS text FROM vocabulary UNION SELECT word FROM d_search_index)
    WHERE rtrim(text, ' ') <> ''
),
terms AS (SELECT taxonomy, source_tid, name, folded, bare FROM vocabulary LEFT JOIN forms ON text = name),
words AS (SELECT DISTINCT sid, word, folded, bare FROM d_search_index JOIN forms ON text = word)
SELECT taxonomy, source_tid, name,
       count(DISTINCT sid) FILTER (word = name) AS exact_nodes,
       count(DISTINCT sid) FILTER (words.folded = t.folded) AS case_blind_nodes,
       count(DISTINCT sid) AS accent_blind_nodes,
       (SELECT count(*) FROM terms o WHERE o.bare = t.bare AND o.folded <> t.folded) AS accent_twins
FROM terms t LEFT JOIN words ON words.bare = t.bare
GROUP BY taxonomy, source_tid, name, t.folded, t.bare
