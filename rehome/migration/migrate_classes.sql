SELECT object_id, name, slug FROM class_links
