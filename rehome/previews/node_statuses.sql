SELECT nid, status, CASE status WHEN 1 THEN 'publish' ELSE 'private' END AS post_status FROM d_node
