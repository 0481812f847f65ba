SELECT tid, name, description FROM d_term_data WHERE tid IN (SELECT tid FROM d_term_node)
