SELECT nid, tid FROM d_term_node GROUP BY ALL
