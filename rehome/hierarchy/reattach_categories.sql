WITH above AS (
    SELECT tid, arg_min(at_tid, len(visited)) FILTER (at_tid <> tid AND is_category) AS nearest,
           bool_or(parent = tid AND parent <> 0) AND tid = min(at_tid) FILTER (is_category) AS heads_loop
    FROM (SELECT *, at_tid IN (SELECT tid FROM used_terms) AS is_category FROM tree_walks)
    GROUP BY tid
)
SELECT term_id, parent AS old_parent, CASE WHEN heads_loop THEN 0 ELSE coalesce(nearest, 0) END AS new_parent,
       CASE WHEN heads_loop THEN 'loop_cut' WHEN new_parent = parent THEN 'none'
            WHEN new_parent = 0 THEN 'orphaned' ELSE 'lifted' END AS change
FROM categories JOIN above ON tid = term_id
