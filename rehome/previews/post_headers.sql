SELECT nid AS id, uid AS post_author, title AS post_title, 0::BIGINT AS post_parent FROM d_node
