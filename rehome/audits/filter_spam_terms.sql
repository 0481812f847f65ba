SELECT tid, name, strlen(name)::INTEGER AS name_bytes, (strlen(name) < 50) IS TRUE AS kept,
       count(*) FILTER (name IS NULL OR strlen(name) >= 50) AS lost_links
FROM used_terms JOIN category_links USING (tid)
GROUP BY tid, name
