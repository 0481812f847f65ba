SELECT vid, r.nid, saved, teaser, field_gpa_value AS gpa, field_value_value AS award,
       field_deadline_value[:10] AS deadline
FROM d_node_revisions r JOIN d_content_type_scholarship USING (vid)
