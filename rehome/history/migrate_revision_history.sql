WITH revisions AS (
    SELECT r.vid, nid, (r.vid = n.vid) IS TRUE AS is_current, coalesce(body, '') AS post_content,
           CASE WHEN saved BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(saved * 1000000) END AS valid_from
    FROM d_node_revisions r JOIN d_node n USING (nid)
    WHERE type = 'scholarship'
)
SELECT vid, nid AS post_id, row_number() OVER history AS revision_no, valid_from,
       lead(valid_from) OVER history AS valid_to, is_current, post_content,
       (post_content = lag(post_content) OVER history) IS NOT TRUE AS content_changed
FROM revisions
WINDOW history AS (PARTITION BY nid ORDER BY vid)
