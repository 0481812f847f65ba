SELECT nid, count(*) FILTER (is_link) AS dropped_links, count(*) FILTER (NOT is_link) AS dropped_attributes
FROM (SELECT object_id AS nid, true AS is_link FROM term_links UNION ALL SELECT post_id, false FROM attributes)
ANTI JOIN posts USING (nid)
GROUP BY nid
