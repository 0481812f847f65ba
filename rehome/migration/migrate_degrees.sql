SELECT object_id, name, slug FROM degree_links
