SELECT * FROM (
    SELECT 'wp_posts' AS target_table, nid AS id, '' AS label, count(DISTINCT dst) AS copies
    FROM posts JOIN d_url_alias ON src = 'node/' || nid GROUP BY nid
    UNION ALL
    SELECT 'wp_term_taxonomy', tid, '', count(DISTINCT parent)
    FROM used_terms JOIN d_term_hierarchy USING (tid) GROUP BY tid
    UNION ALL
    SELECT 'wp_term_relationships', nid, label, count(label) FROM major_rows WHERE is_latest GROUP BY nid, label
)
WHERE copies > 1
