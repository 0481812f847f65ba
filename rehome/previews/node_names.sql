SELECT nid, coalesce(string_split(min(dst), '/')[-1], '') AS post_name
FROM d_node LEFT JOIN d_url_alias ON src = 'node/' || nid
GROUP BY nid
