SELECT tid, name, description
FROM d_term_data
WHERE lower(rtrim(name, ' ')) IN (SELECT lower(rtrim(name, ' ')) FROM major_links)
