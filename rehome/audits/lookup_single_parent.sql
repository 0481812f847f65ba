WITH found AS (
    SELECT tid, count(DISTINCT parent) AS matches, CASE WHEN matches = 1 THEN max(parent) END AS parent
    FROM d_term_data LEFT JOIN d_term_hierarchy USING (tid)
    GROUP BY tid
)
SELECT f.tid, matches, ['none', 'found', 'ambiguous'][least(matches, 2) + 1] AS outcome, parent,
       p.name AS parent_name
FROM found f LEFT JOIN d_term_data p ON p.tid = nullif(parent, 0)
