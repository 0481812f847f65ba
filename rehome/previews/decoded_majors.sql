SELECT nid, vid, raw_value AS field_fields_value, coalesce(label, raw_value) AS label FROM major_rows
