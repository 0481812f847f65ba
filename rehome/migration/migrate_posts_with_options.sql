WITH nodes AS (
    SELECT n.*, r.body, r.teaser,
           (SELECT coalesce(min(dst), '') FROM d_url_alias WHERE src = 'node/' || n.nid) AS alias,
           try(timezone('America/New_York', to_timestamp(created))) AS local_created,
           try(timezone('America/New_York', to_timestamp(changed))) AS local_changed
    FROM d_node n JOIN d_node_revisions r ON r.vid = n.vid
    WHERE n.type IN ('scholarship', 'page', 'story')
)
SELECT nid AS id, coalesce(uid, 0) AS post_author,
       CASE WHEN year(local_created) BETWEEN 1 AND 9999 THEN local_created END AS post_date,
       coalesce(body, '') AS post_content, coalesce(title, '') AS post_title,
       coalesce(teaser, '') AS post_excerpt,
       CASE WHEN alias[11] = '/' THEN alias[12:] ELSE alias END AS post_name,
       CASE WHEN year(local_changed) BETWEEN 1 AND 9999 THEN local_changed END AS post_modified,
       CASE type WHEN 'scholarship' THEN 'post' ELSE type END AS post_type,
       CASE status WHEN 1 THEN 'publish' ELSE 'private' END AS post_status
FROM nodes
