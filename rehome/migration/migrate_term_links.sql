SELECT * FROM term_links
