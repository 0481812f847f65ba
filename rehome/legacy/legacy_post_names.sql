WITH aliases AS (
    SELECT DISTINCT nid, dst, string_split(CASE WHEN dst[11] = '/' THEN dst[12:] ELSE dst END, '/') AS segments
    FROM posts JOIN d_url_alias ON src = 'node/' || nid
    WHERE dst IS NOT NULL
)
SELECT nid AS id, dst, CASE WHEN len(segments) > 1 THEN segments[-1] ELSE '' END AS legacy_name,
       string_split(dst, '/')[-1] AS intended_name, legacy_name <> intended_name AS damaged
FROM aliases
