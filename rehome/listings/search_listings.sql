SELECT degree, major, row_number() OVER (PARTITION BY degree, major ORDER BY deadline, id)::INTEGER AS place,
       id, deadline
FROM (SELECT DISTINCT d.slug AS degree, m.label AS major, nid AS id, deadline
      FROM published JOIN latest_fields USING (nid) JOIN major_rows m USING (nid)
      JOIN degree_links d ON d.object_id = nid
      WHERE m.is_latest AND m.label IS NOT NULL AND deadline >= DATE '2017-01-01'
        AND coalesce(field_gpa_value, 0) <= 3)
QUALIFY place <= 5
