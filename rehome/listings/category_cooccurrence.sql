WITH sized AS (SELECT nid, tid, count(*) OVER (PARTITION BY tid) AS nodes FROM category_links)
SELECT a.tid AS tid_a, b.tid AS tid_b, count(*) AS shared_nodes,
       count(*) / (a.nodes + b.nodes - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.nid = b.nid AND a.tid < b.tid
GROUP BY a.tid, b.tid, a.nodes, b.nodes
HAVING count(*) >= 2
