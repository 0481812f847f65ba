WITH degrees AS (
    SELECT nid, unnest([coalesce(slug, 'none'), 'all']) AS degree
    FROM published LEFT JOIN degree_links ON object_id = nid
),
classes AS (
    SELECT p.nid, unnest([coalesce(code::VARCHAR, 'none'), 'all']) AS class_code
    FROM published p LEFT JOIN class_rows c ON c.nid = p.nid AND is_latest AND code IS NOT NULL
),
needs AS (
    SELECT p.nid, unnest([coalesce(field_need_value, 'none'), 'all']) AS need
    FROM published p LEFT JOIN latest_fields f ON f.nid = p.nid AND field_need_value IN ('0', '1')
)
SELECT degree, class_code, need, count(DISTINCT nid) AS post_count
FROM degrees JOIN classes USING (nid) JOIN needs USING (nid)
GROUP BY ALL
