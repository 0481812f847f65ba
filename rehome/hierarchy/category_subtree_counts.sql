WITH subtrees AS (SELECT ancestor_tid, tid FROM reaches UNION SELECT tid, tid FROM d_term_data),
links AS (SELECT * FROM d_term_node WHERE nid IN (SELECT nid FROM published))
SELECT ancestor_tid AS tid, count(DISTINCT s.tid) - 1 AS descendants,
       count(DISTINCT nid) FILTER (s.tid = ancestor_tid) AS direct_posts, count(DISTINCT nid) AS total_posts
FROM subtrees s LEFT JOIN links l ON l.tid = s.tid
WHERE ancestor_tid IN (SELECT tid FROM d_term_data)
GROUP BY ancestor_tid
