SELECT labels.label, count(DISTINCT nid) AS node_count
FROM (SELECT label FROM major_codes UNION SELECT 'Others') AS labels
LEFT JOIN major_rows r ON coalesce(r.label, 'Others') = labels.label AND is_latest AND raw_value IS NOT NULL
GROUP BY labels.label
