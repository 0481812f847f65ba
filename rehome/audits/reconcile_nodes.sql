SELECT nid, coalesce(fate, 'absent') AS fate,
       (SELECT count(*) FROM category_links l WHERE l.nid = ids.nid) AS category_links,
       (SELECT count(*) FROM attributes WHERE post_id = ids.nid) AS attribute_rows,
       nid NOT IN (SELECT nid FROM posts)
           AND nid IN (SELECT nid FROM category_links UNION SELECT post_id FROM attributes) AS stranded
FROM (SELECT nid FROM d_node UNION SELECT nid FROM d_term_node
      UNION SELECT nid FROM d_content_type_scholarship) AS ids
LEFT JOIN fates USING (nid)
