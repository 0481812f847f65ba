WITH RECURSIVE leads AS (
    SELECT dst, min(src) AS src, regexp_full_match(min(src), 'node/[1-9]\d{0,17}') AS at_node
    FROM d_url_alias WHERE src <> '' AND dst <> '' GROUP BY dst
),
walks(path, target, at_node, visited) AS (
    SELECT dst, src, at_node, [dst] FROM leads
    UNION ALL
    SELECT path, l.src, l.at_node, list_append(visited, l.dst)
    FROM walks w JOIN leads l ON l.dst = w.target
    WHERE NOT w.at_node AND NOT list_contains(visited, l.dst)
),
ends AS (SELECT * FROM walks WHERE at_node OR target NOT IN (SELECT dst FROM leads))
SELECT dst AS path, CASE WHEN e.at_node THEN 'node' WHEN NOT e.at_node THEN 'other' ELSE 'loop' END AS outcome,
       target, CASE WHEN e.at_node THEN try_cast(target[6:] AS BIGINT) END AS nid, len(visited)::INTEGER AS hops
FROM leads LEFT JOIN ends e ON e.path = dst
