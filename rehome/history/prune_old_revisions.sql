WITH revisions AS (
    SELECT nid, strlen(concat(body, teaser)) AS bytes,
           vid IN (SELECT vid FROM d_node WHERE vid IS NOT NULL)
               OR (vid = max(vid) OVER (PARTITION BY nid) AND nid IN (SELECT nid FROM d_node)) AS kept
    FROM d_node_revisions
)
SELECT nid, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS archived_rows,
       coalesce(sum(bytes) FILTER (NOT kept), 0)::BIGINT AS archived_bytes
FROM revisions
GROUP BY nid
