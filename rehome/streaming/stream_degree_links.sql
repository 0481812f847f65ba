SELECT object_id, name FROM degree_links
