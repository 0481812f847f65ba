WITH links AS (
    SELECT nid, tid, nid IN (SELECT nid FROM posts) AS is_post,
           CASE WHEN tid IN (SELECT tid FROM used_terms) THEN 'migrated'
                WHEN tid IN (SELECT tid FROM d_term_data) THEN 'no_hierarchy' ELSE 'no_term' END AS status
    FROM d_term_node
)
SELECT tid, status, count(*) AS source_rows, count(*) - count(DISTINCT nid) AS repeated_rows,
       count(DISTINCT nid) FILTER (status = 'migrated' AND is_post) AS post_links,
       count(DISTINCT nid) FILTER (status = 'migrated' AND NOT is_post) AS stranded_links,
       count(DISTINCT nid) FILTER (status <> 'migrated') AS dropped_links
FROM links
GROUP BY tid, status
