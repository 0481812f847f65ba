SELECT n.nid AS id, coalesce(n.uid, 0) AS post_author, coalesce(title[:255], '') AS post_title,
       coalesce(teaser[:65535], '') AS post_excerpt, coalesce(body[:65535], '') AS post_content,
       0::BIGINT AS post_parent,
       (4 - list_count([n.uid::VARCHAR, title, teaser, body]))::INTEGER AS defaulted,
       len(list_filter([length(title) - 255, length(teaser) - 65535, length(body) - 65535],
                       lambda excess: excess > 0))::INTEGER AS truncated
FROM d_node n JOIN d_node_revisions r ON r.vid = n.vid
