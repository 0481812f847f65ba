WITH successions AS (
    SELECT nid, vid, lead(vid) OVER (PARTITION BY nid ORDER BY vid) AS next_vid
    FROM (SELECT DISTINCT nid, vid FROM major_rows)
),
held AS (SELECT nid, vid, label FROM major_rows WHERE label IS NOT NULL),
inherited AS (
    SELECT nid, next_vid AS vid, label FROM held JOIN successions USING (nid, vid) WHERE next_vid IS NOT NULL
)
SELECT *, 'added' AS action FROM (FROM held EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM held)
