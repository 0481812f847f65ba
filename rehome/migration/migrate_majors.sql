SELECT object_id, name, slug FROM major_links
