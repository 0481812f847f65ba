SELECT nid AS id, r.vid, coalesce(title, '') AS post_title,
       coalesce(body, '').replace('<p>&nbsp;</p>', '').replace('<p class="italic">&nbsp;</p>', '') AS post_content,
       coalesce(teaser, '') AS post_excerpt, CASE status WHEN 1 THEN 'publish' ELSE 'private' END AS post_status
FROM d_node_revisions r JOIN d_node USING (nid)
WHERE type = 'scholarship'
QUALIFY r.vid = max(r.vid) OVER (PARTITION BY nid)
