SELECT p.nid AS id, coalesce(title, '') AS title,
       array(SELECT tid FROM category_links l WHERE l.nid = p.nid ORDER BY tid) AS category_ids,
       array(SELECT name FROM degree_links WHERE object_id = p.nid ORDER BY name) AS degrees,
       array(SELECT name FROM class_links WHERE object_id = p.nid ORDER BY name) AS classes,
       array(SELECT name FROM major_links WHERE object_id = p.nid ORDER BY name) AS majors,
       field_need_value AS need, field_gpa_value AS gpa, field_value_value AS award,
       field_deadline_value[:10] AS deadline
FROM published p LEFT JOIN latest_fields f ON f.nid = p.nid
