WITH cells(source_table, name, value) AS (
    SELECT 'd_node', * FROM (UNPIVOT (SELECT nid, vid, uid, status::BIGINT AS status, created, changed FROM d_node) ON *)
    UNION ALL SELECT 'd_node_revisions', * FROM (UNPIVOT (SELECT vid, nid, uid, saved FROM d_node_revisions) ON *)
    UNION ALL SELECT 'd_term_data', 'tid', tid FROM d_term_data
    UNION ALL SELECT 'd_term_hierarchy', * FROM (UNPIVOT (SELECT tid, parent FROM d_term_hierarchy) ON *)
    UNION ALL SELECT 'd_term_node', * FROM (UNPIVOT (SELECT nid, tid FROM d_term_node) ON *)
    UNION ALL SELECT 'd_search_index', 'sid', sid FROM d_search_index
    UNION ALL SELECT 'd_content_field_class', * FROM (UNPIVOT (SELECT nid, vid FROM d_content_field_class) ON *)
    UNION ALL SELECT 'd_content_field_fields', * FROM (UNPIVOT (SELECT nid, vid FROM d_content_field_fields) ON *)
    UNION ALL
    SELECT 'd_content_type_scholarship', * FROM (UNPIVOT (SELECT nid, vid FROM d_content_type_scholarship) ON *)
),
uses AS (SELECT source_table || '.' || name AS place, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
sizes AS (SELECT place, count(*) AS n_values, sum(n) AS n_rows FROM uses GROUP BY place),
shared AS (
    SELECT c.place AS child, p.place AS parent, count(*) AS shared_values, sum(c.n) AS shared_rows
    FROM uses c JOIN uses p ON p.value = c.value AND p.place <> c.place
    GROUP BY ALL
)
SELECT child, parent, shared_values, c.n_values - shared_values AS missing_values,
       (c.n_rows - shared_rows)::BIGINT AS missing_rows, p.n_values - shared_values AS unused_values,
       row_number() OVER (PARTITION BY child ORDER BY p.n_values - 2 * shared_values, parent)::INTEGER AS rank
FROM shared JOIN sizes c ON c.place = child JOIN sizes p ON p.place = parent
WHERE 100 * shared_values >= 90 * c.n_values AND 100 * p.n_values >= 90 * p.n_rows
