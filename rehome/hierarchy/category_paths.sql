SELECT d.tid, CASE WHEN at_tid IS NULL THEN 'loop' WHEN parent = 0 THEN 'rooted' ELSE 'broken' END AS status,
       at_tid AS top_tid, (len(visited) - 1)::INTEGER AS depth, path
FROM d_term_data d
LEFT JOIN (SELECT * FROM tree_walks
           WHERE coalesce(parent, 0) = 0 OR parent NOT IN (SELECT tid FROM d_term_data)) AS ends USING (tid)
