WITH held(taxonomy, nid, label) AS (
    SELECT 'degree', sid, word FROM d_search_index WHERE type = 'field_15'
    UNION SELECT 'major', nid, label FROM major_rows WHERE is_latest
)
SELECT tid, taxonomy, name, count(DISTINCT nid) AS node_count
FROM used_terms JOIN held ON rtrim(lowered, ' ') = lower(rtrim(label, ' '))
WHERE trim(name, ' ') <> ''
GROUP BY ALL
