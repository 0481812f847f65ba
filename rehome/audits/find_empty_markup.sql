WITH pairs_of_tags AS (
    SELECT vid, unnest(regexp_extract_all(
        html,
        '<[A-Za-z][A-Za-z0-9]*([ \t\r\n][^<>]*)?>([ \t\r\n\x{A0}]|&[Nn][Bb][Ss][Pp];)*</[A-Za-z0-9]+>')) AS fragment
    FROM (SELECT vid, body AS html FROM d_node_revisions UNION ALL SELECT NULL, post_content FROM target_posts)
)
SELECT fragment, count(vid) AS occurrences, count(DISTINCT vid) AS revisions, count(*) - count(vid) AS left_in_posts
FROM pairs_of_tags
WHERE lower(regexp_extract(fragment, '^<(\w+)', 1)) = lower(regexp_extract(fragment, '</(\w+)>$', 1))
GROUP BY fragment
