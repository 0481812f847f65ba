SELECT tid, name, description FROM d_term_data WHERE strlen(name) < 50
