SELECT target_table,
       CASE WHEN target_table IN ('wp_terms', 'wp_term_taxonomy') THEN (SELECT count(*) FROM target_terms)
            ELSE 0 END AS rows_before,
       0::BIGINT AS rows_after
FROM site_report
