SELECT nid, tid, count(*) AS copies FROM d_term_node GROUP BY ALL HAVING copies > 1
