WITH wishes AS (
    SELECT DISTINCT nid, tid, coalesce(term_taxonomy_id, 0) AS wanted
    FROM d_term_node LEFT JOIN vocabulary ON term_id = tid AND taxonomy = 'category'
),
decided AS (
    SELECT *,
           CASE WHEN wanted = tid THEN 'same'
                WHEN list_contains(list(tid) OVER (PARTITION BY nid), wanted) THEN 'blocked'
                WHEN tid > min(tid) OVER (PARTITION BY nid, wanted) THEN 'blocked'
                ELSE 'moved' END AS outcome
    FROM wishes
)
SELECT nid AS object_id, tid AS old_id, CASE outcome WHEN 'moved' THEN wanted ELSE tid END AS new_id, outcome
FROM decided
