WITH claims AS (
    SELECT 'node/' || nid AS old_path, nid, post_name FROM posts
    UNION
    SELECT dst, nid, post_name FROM posts JOIN d_url_alias ON src = 'node/' || nid WHERE dst <> ''
)
SELECT old_path, nid AS id, post_name, count(*) OVER (PARTITION BY old_path) AS claimants
FROM claims
QUALIFY nid = min(nid) OVER (PARTITION BY old_path)
