SELECT DISTINCT nid, tid, dense_rank() OVER (ORDER BY nid, tid) AS link_id FROM d_term_node
