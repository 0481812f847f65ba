SELECT DISTINCT ON (nid) nid, vid FROM d_node_revisions ORDER BY nid, vid DESC
