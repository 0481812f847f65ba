SELECT l.nid AS id, target_nid, coalesce(fate, 'absent') AS reason, count(*) AS occurrences
FROM body_links l LEFT JOIN fates f ON f.nid = target_nid
WHERE l.nid IN (SELECT nid FROM published) AND target_nid NOT IN (SELECT nid FROM published)
GROUP BY ALL
