WITH survivors AS (
    SELECT tid, CASE WHEN trim(name, ' ') <> '' THEN min(tid) OVER (PARTITION BY lower(rtrim(name, ' ')))
                     ELSE tid END AS survivor
    FROM d_term_data
)
SELECT nid, d.tid, d.name, count(DISTINCT s.tid) AS merged_from
FROM d_term_node l JOIN survivors s ON s.tid = l.tid JOIN d_term_data d ON d.tid = survivor
GROUP BY ALL
