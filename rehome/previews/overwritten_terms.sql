SELECT term_id, name, parent
FROM (SELECT term_id, name, 0 AS parent, 1 AS written FROM target_terms
      UNION ALL
      SELECT tid, name, parent, 2 FROM d_term_data JOIN d_term_hierarchy USING (tid))
QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY written DESC, parent DESC) = 1
