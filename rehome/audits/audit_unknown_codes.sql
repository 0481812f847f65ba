SELECT field, raw_value, count(*) AS row_count, count(DISTINCT nid) FILTER (is_latest) AS latest_nodes
FROM (SELECT * FROM class_rows UNION ALL SELECT * FROM major_rows)
WHERE code IS NULL AND raw_value IS NOT NULL
GROUP BY ALL
