SELECT tid, name, (SELECT count(*) FROM d_term_node l WHERE l.tid = d.tid) AS link_rows FROM d_term_data d
