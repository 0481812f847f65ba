SELECT make_timestamp(saved * 1000000)::DATE AS edit_day, count(*) AS revisions, count(DISTINCT nid) AS nodes,
       count(DISTINCT uid) AS editors
FROM d_node_revisions
WHERE saved BETWEEN -62135596800 AND 253402300799
GROUP BY ALL
