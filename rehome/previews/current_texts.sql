SELECT n.nid, vid, body, teaser FROM d_node n JOIN d_node_revisions USING (vid)
