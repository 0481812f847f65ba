WITH parts AS (SELECT nid, string_split(coalesce(body, ''), 'href="/node/') AS parts FROM posts),
pieces AS (SELECT nid, unnest(parts) AS piece, unnest(range(len(parts))) AS place FROM parts),
links AS (
    SELECT *, CASE WHEN place > 0 THEN nullif(regexp_extract(piece, '^(\d{1,18})"', 1), '') END AS digits
    FROM pieces
)
SELECT l.nid AS id,
       string_agg(CASE WHEN place = 0 THEN piece
                       WHEN post_name IS NULL THEN 'href="/node/' || piece
                       ELSE 'href="/' || post_name || '/' || piece[length(digits) + 1:] END,
                  '' ORDER BY place) AS post_content,
       count(post_name) AS rewritten, count(digits) - count(post_name) AS unresolved
FROM links l LEFT JOIN posts p ON p.nid = digits::BIGINT AND post_name <> ''
GROUP BY l.nid
