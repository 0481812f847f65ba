SELECT term_id, name, count(*) AS count FROM categories JOIN category_links ON tid = term_id GROUP BY ALL
