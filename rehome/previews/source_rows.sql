SELECT nid, vid, uid, type, title, status, created, changed FROM d_node
