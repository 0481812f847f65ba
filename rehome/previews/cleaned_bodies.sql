SELECT vid, body.replace('<p>&nbsp;</p>', '').replace('<p class="italic">&nbsp;</p>', '') AS body
FROM d_node_revisions
