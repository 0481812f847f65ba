SELECT t.tid, t.name, coalesce(t.parent, 0) AS parent, count(DISTINCT w.tid) AS categories_below
FROM tree_walks w JOIN tree t ON t.tid = w.at_tid
WHERE w.tid IN (SELECT tid FROM used_terms) AND t.tid NOT IN (SELECT tid FROM used_terms)
GROUP BY t.tid, t.name, t.parent
